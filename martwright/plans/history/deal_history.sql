-- One version per deal and change time, with its period.
-- uses: described_deals
select
    deal_id,
    changed_at as valid_from,
    lead(changed_at) over in_time as valid_to,
    row_number() over in_time as version_no,
    airbyte_raw_id, pipeline_id, deal_stage_id, deal_status, open_closed_status,
    amount, effective_amount, weighted_pipeline_amount, close_date, hubspot_owner_id, hubspot_team_id
from (select distinct on (deal_id, changed_at) * from described_deals order by preference desc)
where deal_id is not null and changed_at is not null
window in_time as (partition by deal_id order by changed_at)
