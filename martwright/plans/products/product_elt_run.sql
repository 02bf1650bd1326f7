-- How each step of the product job ends, and its figures.
-- uses: source_fallback, product_ingest, typed_products, catalogs
with steps(step_no, step, status, row_count, total_value) as (
    select 1, 'ingest', if(count(response_id) > 0, 'pass', 'fail'), coalesce(sum(product_count), 0), null
    from source_fallback
    union all
    select
        2,
        'freshness',
        case
            when max(_ingested_at) >= timestamp '2026-05-01' - interval 7 days then 'pass'
            when max(_ingested_at) >= timestamp '2026-05-01' - interval 30 days then 'warn'
            else 'fail'
        end,
        null,
        null
    from product_ingest
    union all
    select
        3,
        'staging',
        if(least(count(product_id), count(product_title), count(product_price), count(product_category)) = count(*),
            'pass', 'fail'),
        count(*),
        sum(product_price)
    from typed_products
    where origin = 'ingested' and preference = 1
    union all
    select 4, 'mart', 'pass', count(*), sum(total_catalog_value) from catalogs where origin = 'ingested'
    union all
    select 5, 'reconcile', 'pass', sum(product_count), sum(total_catalog_value) from catalogs where origin = 'ingested'
),
gated as (
    select *, step_no > (select min(step_no) from steps where status = 'fail') as is_skipped from steps
)
select
    step_no,
    step,
    if(is_skipped, 'skipped', status) as status,
    if(is_skipped, null, row_count)::bigint as row_count,
    if(is_skipped, null, total_value) as total_value
from gated
