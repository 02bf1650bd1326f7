-- The keys of the properties JSON by the kind of their last value.
-- uses: typed_deals
with objects as (
    select *, try_cast(properties_json as json) as document from typed_deals where json_type(document) = 'OBJECT'
),
entries as (
    select distinct on (airbyte_raw_id, property_key) *
    from (
        select
            airbyte_raw_id,
            deal_id,
            airbyte_extracted_at,
            unnest(json_keys(document)) as property_key,
            lower(unnest(json_type(document, '$.*'))) as json_kind,
            generate_subscripts(json_keys(document), 1) as place
        from objects
    )
    order by place desc
)
select
    property_key,
    case
        when json_kind = 'varchar' then 'string'
        when json_kind in ('bigint', 'ubigint', 'double') then 'number'
        else json_kind
    end as value_kind,
    count(*) as records,
    count(distinct deal_id) as deals,
    min(airbyte_extracted_at) as first_seen_at,
    max(airbyte_extracted_at) as last_seen_at
from entries
group by all
