-- The latest extraction of each distinct content.
-- uses: typed_deals
select
    airbyte_raw_id,
    deal_id,
    airbyte_extracted_at,
    date_trunc('month', airbyte_extracted_at)::date as extracted_month,
    min(airbyte_extracted_at) over same_content as first_extracted_at,
    count(*) over same_content as copies
from (
    select
        _airbyte_raw_id as airbyte_raw_id,
        [*columns(* exclude (_airbyte_raw_id, _airbyte_extracted_at, _airbyte_generation_id))] as content
    from raw_deals
)
join typed_deals using (airbyte_raw_id)
window same_content as (partition by content)
qualify row_number() over (partition by content order by airbyte_extracted_at desc nulls last, airbyte_raw_id desc) = 1
