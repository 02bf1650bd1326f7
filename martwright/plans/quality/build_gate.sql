-- Each model's rows and failing tests in both modes, as far as the models upstream of it let it be built.
-- Only not-null tests can fail: the models' keys are unique and their statuses accepted by construction.
-- uses: enriched_deals, stg_products
with modes(mode) as (values ('strict'), ('quarantine')),
deals as (
    select
        mode,
        count(deal_status) as staged,
        (count(deal_id) < staged)::int as id_fails,
        (count(pipeline_id) < staged)::int + (count(deal_stage_id) < staged)::int as stage_fails,
        (count(created_month) < staged)::int as month_fails,
        count(distinct created_month) + month_fails as months,
        count(distinct (
            created_month, close_month, pipeline_id, deal_stage_id, deal_status, open_closed_status,
            deal_source, analytics_source, analytics_latest_source, project_type
        )) filter (deal_status is not null) as combinations
    from modes
    left join enriched_deals on mode = 'strict' or deal_id || pipeline_id || deal_stage_id is not null
    group by mode
),
products as (
    select
        mode,
        count(ingested_at) as staged,
        (count(product_id) < staged)::int + (count(product_title) < staged)::int
            + (count(product_price) < staged)::int + (count(product_category) < staged)::int as fails,
        count(distinct product_category) as categories
    from modes
    left join stg_products
        on mode = 'strict' or product_id || product_title || product_price || product_category is not null
    group by mode
),
models(mode, model, upstream_fails, row_count, fails) as (
    select mode, 'stg_deals', 0, staged, id_fails + stage_fails from deals
    union all select mode, 'enriched_deals', id_fails + stage_fails, staged, 0 from deals
    union all select mode, 'sales_mart', id_fails + stage_fails, combinations, 0 from deals
    union all select mode, 'monthly_mart', id_fails + stage_fails, months, month_fails from deals
    union all select mode, 'stg_products', 0, staged, fails from products
    union all select mode, 'catalog_mart', fails, categories, 0 from products
)
select
    mode,
    model,
    case when upstream_fails > 0 then 'skipped' when fails > 0 then 'fail' else 'pass' end as status,
    if(upstream_fails = 0, row_count, null) as row_count,
    if(upstream_fails = 0, fails, null) as failed_tests
from models
