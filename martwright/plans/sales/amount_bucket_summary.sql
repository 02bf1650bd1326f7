-- The deals by size bucket and type.
-- uses: enriched_deals
select
    amount_bucket,
    deal_type,
    count(*) as deal_count,
    count(*) filter (is_closed) as closed_deals,
    count(*) filter (is_closed_won) as won_deals,
    won_deals / nullif(closed_deals, 0) as win_rate,
    sum(effective_amount) as total_value,
    median(created_to_close_days::double) filter (is_closed_won) as median_days_to_win
from enriched_deals
group by amount_bucket, deal_type
