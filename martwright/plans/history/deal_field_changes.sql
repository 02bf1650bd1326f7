-- Each watched field of each version against the version before.
-- uses: deal_history
with texts as (
    select
        deal_id, valid_from, version_no,
        deal_stage_id, deal_status, amount::varchar as amount, close_date::varchar as close_date,
        hubspot_owner_id, hubspot_team_id, pipeline_id
    from deal_history
)
select
    deal_id,
    valid_from as changed_at,
    field_name,
    lag(new_value) over (partition by deal_id, field_name order by valid_from) as old_value,
    new_value
from texts unpivot include nulls (
    new_value for field_name in (
        deal_stage_id, deal_status, amount, close_date, hubspot_owner_id, hubspot_team_id, pipeline_id
    )
)
qualify version_no > 1 and old_value is distinct from new_value
