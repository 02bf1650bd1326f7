-- The catalog of the stored products and that of the newly ingested ones.
-- uses: typed_products
select
    origin,
    product_category,
    count(*) as product_count,
    min(product_price) as min_product_price,
    max(product_price) as max_product_price,
    sum(product_price)::double / count(product_price) as average_product_price,
    sum(product_price) as total_catalog_value,
    sum(rating_rate)::double / count(rating_rate) as average_rating,
    sum(rating_count)::bigint as total_rating_count,
    count(*) filter (rating_rate >= 4) as highly_rated_product_count,
    count(*) filter (product_price >= 100) as premium_product_count,
    timestamp '2026-05-01' as mart_updated_at
from typed_products
where preference = 1
group by origin, product_category
