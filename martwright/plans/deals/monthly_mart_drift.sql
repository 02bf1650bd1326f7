-- The incrementally refreshed mart against a full rebuild.
-- uses: monthly_mart, monthly_mart_incremental
select
    coalesce(old.created_month, new.created_month) as created_month,
    case
        when old.deals_created is null then 'missing'
        when new.deals_created is null then 'orphaned'
        when (old.open_deals, old.closed_deals, old.won_deals, old.lost_deals, old.closed_other_deals)
            = (new.open_deals, new.closed_deals, new.won_deals, new.lost_deals, new.closed_other_deals)
            and old.total_pipeline_value = new.total_pipeline_value
            and old.weighted_pipeline_value = new.weighted_pipeline_value then 'current'
        else 'stale'
    end as state,
    old.deals_created as stored_deals,
    new.deals_created as rebuilt_deals,
    coalesce(new.won_deals, 0) - coalesce(old.won_deals, 0) as won_difference,
    coalesce(new.total_pipeline_value, 0) - coalesce(old.total_pipeline_value, 0) as value_difference,
    coalesce(new.weighted_pipeline_value, 0) - coalesce(old.weighted_pipeline_value, 0) as weighted_difference
from monthly_mart_incremental as old
full join monthly_mart as new on old.created_month is not distinct from new.created_month
