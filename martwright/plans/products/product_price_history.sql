-- The unbroken runs of loads in which a product kept its price.
-- uses: typed_products
with loads as (
    select distinct on (product_id, ingested_at) * from typed_products where origin = 'stored' order by preference
),
islands as (
    select
        *,
        row_number() over (partition by product_id order by ingested_at)
            - row_number() over (partition by product_id, product_price order by ingested_at) as island
    from loads
    where product_id is not null and product_price is not null
),
periods as (
    select product_id, product_price, min(ingested_at) as valid_from, count(*) as loads
    from islands
    group by product_id, product_price, island
)
select
    product_id,
    valid_from,
    lead(valid_from) over in_time as valid_to,
    product_price,
    lag(product_price) over in_time as previous_price,
    product_price - previous_price as price_change,
    loads
from periods
window in_time as (partition by product_id order by valid_from)
