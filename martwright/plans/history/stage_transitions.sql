-- The moves between each pair of stages.
-- uses: stage_entries
select
    from_stage_id,
    to_stage_id,
    origin.stage_label as from_label,
    goal.stage_label as to_label,
    case
        when origin.pipeline_id != goal.pipeline_id then 'across'
        when origin.display_order < goal.display_order then 'forward'
        when origin.display_order >= goal.display_order then 'backward'
        else 'unknown'
    end as direction,
    count(*) as moves,
    count(distinct deal_id) as deals,
    count(*) / sum(count(*)) over (partition by from_stage_id) as move_share
from stage_entries
left join deal_stages as origin on origin.deal_stage_id = from_stage_id
left join deal_stages as goal on goal.deal_stage_id = to_stage_id
where from_stage_id is not null
group by 1, 2, 3, 4, 5
