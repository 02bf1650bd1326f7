-- The totals of staging and of the catalog mart, and whether they agree.
-- uses: stg_products, catalog_mart
with layers(layer, total_products, total_catalog_value) as (
    select 'staging', count(*), sum(product_price)::decimal(38, 2) from stg_products
    union all
    select 'mart', sum(product_count)::bigint, sum(total_catalog_value)::decimal(38, 2) from catalog_mart
)
select
    *,
    (select count(distinct (coalesce(total_products, -1), coalesce(total_catalog_value, 0))) = 1 from layers) as passed
from layers
