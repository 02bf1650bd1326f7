-- The stored and the newly ingested product rows, typed, and numbered from the preferred row of each product.
-- uses: product_ingest
with typed as (
    select
        id as product_id,
        title as product_title,
        try_cast(price::varchar as decimal(38, 9)) as product_price,
        description as product_description,
        lower(regexp_replace(category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) as product_category,
        image as product_image_url,
        try_cast(raw.rating_rate::varchar as decimal(38, 9)) as rating_rate,
        try_cast(try_cast(raw.rating_count::varchar as decimal(38, 0)) as bigint) as rating_count,
        _ingested_at at time zone 'UTC' as ingested_at,
        _source as source_name,
        origin
    from (
        select *, 'stored' as origin from raw_products
        union all by name
        select * replace (_ingested_at at time zone 'UTC' as _ingested_at), 'ingested' as origin from product_ingest
    ) as raw
)
select
    *,
    row_number() over (
        partition by origin, product_id
        order by
            ingested_at desc, product_title desc nulls last, product_price desc nulls last,
            product_description desc nulls last, product_category desc nulls last,
            product_image_url desc nulls last, rating_rate desc nulls last, rating_count desc nulls last,
            source_name desc
    ) as preference
from typed
