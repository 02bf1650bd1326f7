-- The price periods at ten times the price of the periods on either side, or more.
-- uses: product_price_history
select
    period.product_id,
    period.valid_from,
    period.valid_to,
    period.product_price,
    greatest(period.previous_price, later.product_price) as usual_price,
    period.product_price::varchar::double / usual_price::varchar::double as price_factor,
    period.valid_to is null as is_latest
from product_price_history as period
left join product_price_history as later on later.product_id = period.product_id and later.valid_from = period.valid_to
where usual_price > 0 and price_factor >= 10
