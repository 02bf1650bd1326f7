-- Each product of the runs in which both sources answered, staged per source and compared.
-- uses: parsed_responses, response_products
with answers as (
    select run_id, source_rank, min(response_id) as response_id
    from parsed_responses
    where verdict = 'ok' and source_rank in (1, 2)
    group by run_id, source_rank
    qualify count(*) over (partition by run_id) = 2
),
typed as (
    select
        run_id,
        source_rank,
        id as product_id,
        title as product_title,
        try_cast(price::varchar as decimal(38, 9)) as product_price,
        description as product_description,
        lower(regexp_replace(category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) as product_category,
        image as product_image_url,
        try_cast(sent.rating_rate::varchar as decimal(38, 9)) as rating_rate,
        try_cast(try_cast(sent.rating_count::varchar as decimal(38, 0)) as bigint) as rating_count
    from response_products as sent
    join answers using (run_id, response_id)
    where id is not null
),
staged as (
    select distinct on (run_id, source_rank, product_id) *
    from typed
    order by
        product_title desc nulls last, product_price desc nulls last, product_description desc nulls last,
        product_category desc nulls last, product_image_url desc nulls last, rating_rate desc nulls last,
        rating_count desc nulls last
),
compared as (
    select
        run_id,
        product_id,
        concat_ws(
            ',',
            case when one.product_title is distinct from two.product_title then 'product_title' end,
            case when one.product_price is distinct from two.product_price then 'product_price' end,
            case when one.product_description is distinct from two.product_description then 'product_description' end,
            case when one.product_category is distinct from two.product_category then 'product_category' end,
            case when one.product_image_url is distinct from two.product_image_url then 'product_image_url' end,
            case when one.rating_rate is distinct from two.rating_rate then 'rating_rate' end,
            case when one.rating_count is distinct from two.rating_count then 'rating_count' end
        ) as differing,
        case
            when two.source_rank is null then 'only_primary'
            when one.source_rank is null then 'only_fallback'
            when differing = '' then 'same'
            else 'different'
        end as outcome,
        one.product_price as primary_price,
        two.product_price as fallback_price
    from (from staged where source_rank = 1) as one
    full join (from staged where source_rank = 2) as two using (run_id, product_id)
)
select
    run_id, product_id, outcome, if(outcome = 'different', differing, null) as differing_fields,
    primary_price, fallback_price
from compared
