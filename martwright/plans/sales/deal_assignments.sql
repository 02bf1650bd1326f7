-- Each current deal's distinct owners and teams, with equal shares of the credit.
-- uses: stg_deals
with lists as (
    select distinct
        deal_id,
        unnest(['owner', 'team']) as kind,
        unnest([hubspot_owner_id, hubspot_team_id]) as main_id,
        unnest([properties_hs_all_owner_ids, properties_hs_all_team_ids]) as all_ids
    from stg_deals
    join raw_deals on airbyte_raw_id = _airbyte_raw_id
    where deal_id is not null
),
named as (
    select distinct deal_id, kind, main_id, trim(unnest(string_split(concat(main_id, ';', all_ids), ';')), ' ') as id
    from lists
)
select
    deal_id,
    kind,
    id as assignee_id,
    id is not distinct from trim(main_id, ' ') as is_primary,
    1 / count(*) over (partition by deal_id, kind) as credit_share
from named
where id != ''
