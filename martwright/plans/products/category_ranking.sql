-- The categories ranked by catalog value.
-- uses: catalog_mart
select
    product_category,
    product_count,
    total_catalog_value,
    rank() over (order by total_catalog_value desc nulls last)::int as value_rank,
    total_catalog_value::double / nullif(sum(total_catalog_value) over (), 0)::double as value_share,
    highly_rated_product_count > 0 as has_highly_rated,
    premium_product_count > 0 as has_premium
from catalog_mart
