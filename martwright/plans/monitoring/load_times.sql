-- The distinct load times of both sources, and a null time each so that an empty source is still there.
-- uses: typed_deals
select 'raw_deals' as source_table, airbyte_extracted_at as loaded_at from typed_deals
union
select 'raw_products', _ingested_at at time zone 'UTC' from raw_products
union
select unnest(['raw_deals', 'raw_products']), null
