-- Each staged row and required column that is null in it.
-- uses: stg_deals, stg_products
select 'stg_deals' as model, name as column_name, record_id, loaded_at
from (
    unpivot (
        select
            deal_id as record_id,
            airbyte_extracted_at as loaded_at,
            deal_id is null as deal_id,
            pipeline_id is null as pipeline_id,
            deal_stage_id is null as deal_stage_id
        from stg_deals
    ) on columns(* exclude (record_id, loaded_at))
)
where value
union all
select 'stg_products', name, record_id, loaded_at
from (
    unpivot (
        select
            product_id::varchar as record_id,
            ingested_at as loaded_at,
            product_id is null as product_id,
            product_title is null as product_title,
            product_price is null as product_price,
            product_category is null as product_category,
            ingested_at is null as ingested_at
        from stg_products
    ) on columns(* exclude (record_id, loaded_at))
)
where value
