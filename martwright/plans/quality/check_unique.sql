-- The repeated values of the raw key columns.
with keys(table_name, column_name, repeated_value) as (
    select 'raw_deals', 'id', id from raw_deals
    union all select 'raw_deals', '_airbyte_raw_id', _airbyte_raw_id from raw_deals
    union all select 'raw_products', 'id', id::varchar from raw_products
    union all select 'ingestion_run_log', 'run_id', run_id from ingestion_run_log
)
select *, count(*) as occurrences from keys group by all having count(repeated_value) > 1
