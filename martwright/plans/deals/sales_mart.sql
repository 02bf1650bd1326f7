-- The deals' counts, amounts, ages and rates by ten dimensions.
-- uses: enriched_deals
with flagged as (
    select
        *,
        open_closed_status = 'Open' as is_open,
        deal_status = 'Closed Won' as is_won,
        deal_status = 'Closed Lost' as is_lost
    from enriched_deals
)
select
    created_month, close_month, pipeline_id, deal_stage_id, deal_status, open_closed_status,
    deal_source, analytics_source, analytics_latest_source, project_type,
    count(*) as deal_count,
    count(*) filter (is_open) as open_deal_count,
    count(*) filter (not is_open) as closed_deal_count,
    count(*) filter (is_won) as won_deal_count,
    count(*) filter (is_lost) as lost_deal_count,
    count(*) filter (not (is_open or is_won or is_lost)) as closed_other_deal_count,
    count(amount) as deals_with_amount_count,
    count(company_name) as deals_with_company_count,
    count(*) filter (has_company_association) as deals_with_company_association_count,
    count(close_at) as deals_with_close_date_count,
    sum(effective_amount) as total_effective_amount,
    sum(weighted_pipeline_amount) as total_weighted_pipeline_amount,
    (avg(effective_amount) filter (effective_amount != 0))::double as average_deal_amount,
    sum(case when is_open then effective_amount else 0 end) as open_pipeline_amount,
    sum(case when is_open then weighted_pipeline_amount else 0 end) as weighted_open_pipeline_amount,
    sum(case when is_won then effective_amount else 0 end) as won_amount,
    sum(case when is_lost then effective_amount else 0 end) as lost_amount,
    avg(deal_age_days) as average_deal_age_days,
    avg(created_to_close_days) as average_created_to_close_days,
    avg(days_since_last_contact) as average_days_since_last_contact,
    won_deal_count / nullif(closed_deal_count, 0) as closed_won_rate,
    lost_deal_count / nullif(closed_deal_count, 0) as closed_lost_rate,
    timestamp '2026-05-01' as mart_updated_at
from flagged
group by 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
