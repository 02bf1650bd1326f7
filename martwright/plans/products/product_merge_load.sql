-- The stored products after the ingested ones are merged in.
-- uses: typed_products
with products as (
    select
        origin,
        product_id,
        ingested_at,
        struct_pack(
            product_title, product_price, product_description, product_category, product_image_url,
            rating_rate, rating_count
        ) as details
    from typed_products
    where preference = 1 and product_id is not null
),
merged as (
    select
        product_id,
        case
            when kept.origin is null then 'inserted'
            when batch.origin is null then 'untouched'
            when batch.ingested_at <= kept.ingested_at then 'ignored'
            when batch.details is distinct from kept.details then 'updated'
            else 'refreshed'
        end as merge_action,
        if(merge_action in ('untouched', 'ignored'), kept.details, batch.details) as details,
        greatest(kept.ingested_at, batch.ingested_at) as ingested_at,
        kept.details.product_price as previous_price
    from (from products where origin = 'stored') as kept
    full join (from products where origin = 'ingested') as batch using (product_id)
)
select product_id, details.*, ingested_at, merge_action, previous_price from merged
