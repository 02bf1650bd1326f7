-- The totals of the enriched deals and of both monthly marts.
-- uses: enriched_deals, monthly_mart, monthly_mart_incremental
with layers(layer, total_deals, total_pipeline_value, weighted_pipeline_value) as (
    select 'intermediate', count(*), sum(effective_amount), sum(weighted_pipeline_amount) from enriched_deals
    union all
    select 'monthly_mart', sum(deals_created)::bigint, sum(total_pipeline_value), sum(weighted_pipeline_value)
    from monthly_mart
    union all
    select
        'monthly_mart_incremental', sum(deals_created)::bigint, sum(total_pipeline_value), sum(weighted_pipeline_value)
    from monthly_mart_incremental
)
select
    *,
    bool_or(layer = 'intermediate') over (
        partition by total_deals, total_pipeline_value, weighted_pipeline_value
    ) as matches
from layers
