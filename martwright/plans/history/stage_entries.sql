-- The versions with which a deal entered a stage.
-- uses: deal_history
select
    deal_id,
    valid_from,
    lag(deal_stage_id) over (partition by deal_id order by valid_from) as from_stage_id,
    deal_stage_id as to_stage_id
from deal_history
where deal_stage_id is not null
qualify from_stage_id is distinct from to_stage_id
