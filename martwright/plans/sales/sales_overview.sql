-- The counts, values, averages and rates of all deals in one row.
-- uses: enriched_deals
select
    count(*) as deal_count,
    count(*) filter (open_closed_status = 'Open') as open_deal_count,
    count(*) filter (deal_status = 'Closed Won') as won_deal_count,
    count(*) filter (deal_status = 'Closed Lost') as lost_deal_count,
    coalesce(sum(effective_amount), 0) as total_effective_amount,
    coalesce(sum(weighted_pipeline_amount), 0) as total_weighted_pipeline_amount,
    coalesce(sum(effective_amount) filter (open_closed_status = 'Open'), 0) as open_pipeline_amount,
    coalesce(sum(effective_amount) filter (deal_status = 'Closed Won'), 0) as won_amount,
    (avg(effective_amount) filter (effective_amount != 0))::double as average_deal_amount,
    avg(deal_age_days) as average_deal_age_days,
    won_deal_count / nullif(deal_count - open_deal_count, 0) as closed_won_rate,
    lost_deal_count / nullif(deal_count - open_deal_count, 0) as closed_lost_rate
from enriched_deals
