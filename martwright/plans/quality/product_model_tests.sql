-- The failures of each test of the product models.
-- uses: stg_products, catalog_mart
with counts(model, column_name, test_name, failures) as (
    select 'stg_products', name, 'not_null', value
    from (
        unpivot (
            select
                count(*) - count(product_id) as product_id,
                count(*) - count(product_title) as product_title,
                count(*) - count(product_price) as product_price,
                count(*) - count(product_category) as product_category,
                count(*) - count(ingested_at) as ingested_at
            from stg_products
        ) on columns(*)
    )
    union all
    select 'catalog_mart', 'product_category', 'not_null', count(*) - count(product_category) from catalog_mart
    union all
    select 'catalog_mart', 'product_count', 'not_null', count(*) - count(product_count) from catalog_mart
    union all
    select 'stg_products', 'product_id', 'unique', count(product_id)
    from (select product_id from stg_products group by all having count(*) > 1)
    union all
    select 'catalog_mart', 'product_category', 'unique', count(product_category)
    from (select product_category from catalog_mart group by all having count(*) > 1)
)
select *, if(failures = 0, 'pass', 'fail') as status from counts
