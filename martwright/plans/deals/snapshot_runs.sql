-- One row per deal and snapshot run: the source's row, what the run did, and the deal's state after it.
-- uses: described_deals
with recursive sources as (
    select distinct on (run_no, deal_id)
        case when airbyte_generation_id < 2 then 1 when airbyte_generation_id = 2 then 2 else 3 end as run_no,
        deal_id,
        airbyte_raw_id,
        changed_at
    from described_deals
    where deal_id is not null
    order by preference desc
),
runs as (
    select distinct
        0 as run_no,
        deal_id,
        null::timestamp as run_at,
        null::varchar as airbyte_raw_id,
        null::timestamp as previous_valid_from,
        null::timestamp as source_updated_at,
        null::varchar as change_type,
        null::timestamp as current_from,
        []::timestamp[] as versions
    from sources
    union all
    select
        past.run_no + 1,
        past.deal_id,
        ['2025-07-01', '2026-01-01', '2026-05-01'][past.run_no + 1]::timestamp as now,
        sources.airbyte_raw_id,
        past.current_from,
        if(sources.deal_id is null, null, coalesce(changed_at, now)) as offered,
        case
            when offered is null then if(past.current_from is null, null, 'vanished')
            when len(past.versions) = 0 then 'new'
            when past.current_from is null then if(list_contains(past.versions, offered), 'still_closed', 'returned')
            else if(offered > past.current_from, 'changed', 'unchanged')
        end as effect,
        case
            when effect in ('new', 'returned', 'changed') then offered
            when effect = 'unchanged' then past.current_from
        end,
        if(effect in ('new', 'returned', 'changed'), list_append(past.versions, offered), past.versions)
    from runs as past
    left join sources on sources.deal_id = past.deal_id and sources.run_no = past.run_no + 1
    where past.run_no < 3
)
select * from runs where run_no > 0
