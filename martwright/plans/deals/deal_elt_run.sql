-- What a first run of the deal job writes to each table.
-- uses: enriched_deals
with deals as (
    select *, (deal_id || pipeline_id || deal_stage_id || created_month) is not null as is_admitted from enriched_deals
),
tables(table_name, row_count, deal_count, total_value, weighted_value) as (
    select
        'quarantine', count(*), count(*),
        coalesce(sum(effective_amount), 0), coalesce(sum(weighted_pipeline_amount), 0)
    from deals
    where not is_admitted
    union all
    select
        'monthly_mart', count(distinct created_month), count(*),
        coalesce(sum(effective_amount), 0), coalesce(sum(weighted_pipeline_amount), 0)
    from deals
    where is_admitted
    union all
    select
        'sales_mart',
        count(distinct (
            created_month, close_month, pipeline_id, deal_stage_id, deal_status, open_closed_status,
            deal_source, analytics_source, analytics_latest_source, project_type
        )),
        count(*),
        coalesce(sum(effective_amount), 0), coalesce(sum(weighted_pipeline_amount), 0)
    from deals
    where is_admitted
    union all
    select 'snapshot', count(deal_id), count(deal_id), null, null from deals
)
select * from tables
