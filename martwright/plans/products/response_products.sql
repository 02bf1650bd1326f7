-- Every product of every usable response, flat and typed.
-- uses: parsed_responses
with elements as (
    select *, unnest(products) as product, generate_subscripts(products, 1)::int as element_no
    from parsed_responses
    where verdict = 'ok'
),
texts as (
    select
        run_id,
        response_id,
        element_no,
        received_at at time zone 'UTC' as _ingested_at,
        product ->> '$.id' as id_text,
        product ->> '$.title' as title,
        product ->> '$.description' as description,
        product ->> '$.category' as category,
        product ->> if(payload_shape = 'list', '$.image', '$.thumbnail') as image,
        product ->> '$.price' as price,
        product ->> if(payload_shape = 'list', '$.rating.rate', '$.rating') as rating_rate,
        product ->> if(payload_shape = 'list', '$.rating.count', '$.stock') as rating_count
    from elements
)
select
    * exclude (id_text, price, rating_rate, rating_count),
    case when regexp_full_match(id_text, ' *[+-]?\d+ *') then try_cast(id_text as bigint) end as id,
    case when isfinite(try_cast(price as double)) then try_cast(price as double) end as price,
    case when isfinite(try_cast(rating_rate as double)) then try_cast(rating_rate as double) end as rating_rate,
    case when isfinite(try_cast(rating_count as double)) then try_cast(rating_count as double) end as rating_count
from texts
