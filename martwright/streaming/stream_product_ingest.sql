-- The stream ends with the products of each run's chosen response.
-- uses: response_products, source_fallback
select
    run_id, element_no, response_id, id, title, price, description, category, image,
    rating_rate, rating_count, _ingested_at
from response_products
semi join source_fallback using (response_id)
