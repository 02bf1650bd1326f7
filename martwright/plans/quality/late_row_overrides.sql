-- The staged rows that were edited before another row of their deal.
-- uses: typed_deals
with edits as (select *, coalesce(hs_last_modified_at, updated_at) as edited_at from typed_deals)
select
    deal_id,
    staged.airbyte_raw_id as staged_raw_id,
    staged.edited_at as staged_edited_at,
    last(newer.airbyte_raw_id order by newer.edited_at, newer.preference) as newest_raw_id,
    max(newer.edited_at) as newest_edited_at,
    count(distinct newer.edited_at) as hidden_versions
from (select distinct on (deal_id) * from edits order by preference desc) as staged
join edits as newer using (deal_id)
where newer.edited_at > staged.edited_at
group by all
