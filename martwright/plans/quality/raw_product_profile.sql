-- Rows, products and missing fields of the raw products.
select
    count(*) as total_rows,
    count(distinct id) as distinct_products,
    count(*) - count(id) as missing_id,
    count(*) - count(title) as missing_title,
    count(*) - count(price) as missing_price,
    count(*) - count(category) as missing_category,
    max(_ingested_at) at time zone 'UTC' as latest_ingested_at
from raw_products
