-- The products of all usable responses, with a nested rating.
-- uses: response_products
select
    response_id, element_no, id, title, price, description, category, image,
    {'rate': rating_rate, 'count': rating_count} as rating
from response_products
