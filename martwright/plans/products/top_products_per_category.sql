-- The five best highly rated products of each category.
-- uses: stg_products
select
    product_category,
    row_number() over (
        partition by product_category order by rating_rate desc, rating_count desc nulls last, product_id
    )::int as category_rank,
    product_id,
    product_title,
    product_price,
    rating_rate,
    rating_count,
    coalesce(product_price >= 100, false) as is_premium,
    product_price::double / nullif(average_price, 0) as price_ratio
from (select *, avg(product_price) over (partition by product_category)::double as average_price from stg_products)
where product_id is not null and rating_rate >= 4
qualify category_rank <= 5
