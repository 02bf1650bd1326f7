-- Every non-null time, decimal, integer and flag text of the raw deals, with the value it spells, if any.
-- uses: typed_deal_columns
with texts as (
    unpivot raw_deals on columns(* exclude (_airbyte_raw_id)) into name column_name value text
),
classified as (
    select
        _airbyte_raw_id as record,
        column_name,
        target_type,
        text,
        trim(text, ' ') as bare,
        regexp_extract(
            bare,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) as iso
    from texts
    join typed_deal_columns using (column_name)
)
select
    record,
    column_name,
    target_type,
    text,
    case
        when target_type = 'timestamp' and iso.day not like '0000%' then (
            try_cast(trim(iso.day || ' ' || iso.clock) as timestamp)
            - to_hours(coalesce(try_cast(iso.sign || iso.hours as int), 0))
            - to_minutes(coalesce(try_cast(iso.sign || iso.minutes as int), 0))
        )::varchar
        when target_type = 'decimal' and regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            then try_cast(bare as decimal(38, 9))::varchar
        when target_type = 'bigint' and regexp_full_match(bare, '[+-]?\d+') then try_cast(bare as bigint)::varchar
        when target_type = 'boolean' and lower(text) in ('true', 'false') then lower(text)
    end as value
from classified
