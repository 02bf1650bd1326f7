-- The deals by sales process and stage, with the stage list's view of each.
-- uses: enriched_deals
select
    deals.pipeline_id,
    deal_stage_id,
    pipeline_label,
    stage_label,
    display_order,
    case
        when deals.pipeline_id = deal_stages.pipeline_id then 'mapped'
        when stage_label is not null then 'mismatch'
        when deal_stage_id is not null then 'unlisted'
        else 'no_stage'
    end as mapping_state,
    count(*) as deal_count,
    sum(effective_amount) as total_value,
    sum(weighted_pipeline_amount) as weighted_value
from enriched_deals as deals
left join deal_stages using (deal_stage_id)
group by all
