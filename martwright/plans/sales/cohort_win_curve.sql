-- Each creation month's wins by the months they took.
-- uses: enriched_deals
select
    created_month,
    date_diff('month', created_month, close_month)::int as months_to_win,
    cohort_deals,
    count(*) as won_deals,
    sum(effective_amount) as won_value,
    (sum(count(*)) over (partition by created_month order by close_month))::bigint as cumulative_won_deals,
    cumulative_won_deals / cohort_deals as cumulative_win_share
from (select *, count(*) over (partition by created_month) as cohort_deals from enriched_deals)
where deal_status = 'Closed Won' and close_month >= created_month
group by created_month, close_month, cohort_deals
