-- The current deals, with what the rows extracted since mid-February did to each.
-- uses: stg_deals, typed_deals
with batches as (
    select deal_id, count(*) as all_rows, count(*) filter (airbyte_extracted_at < '2026-02-15') as old_rows
    from typed_deals
    group by deal_id
)
select
    stg_deals.*,
    case
        when old_rows = 0 then 'inserted'
        when old_rows = all_rows then 'untouched'
        when airbyte_extracted_at < '2026-02-15' then 'ignored'
        else 'updated'
    end as merge_action
from stg_deals
join batches using (deal_id)
