-- The products of each run's chosen response.
-- uses: response_products, source_fallback
select
    id, title, price, description, category, image, rating_rate, rating_count, _ingested_at,
    'product_feed' as _source
from response_products
semi join source_fallback using (response_id)
