-- The deals that visited each working stage or a later one of its sales process.
-- uses: deal_history
with working as (select * from deal_stages where not is_closing),
visits as (
    select distinct
        deal_id,
        working.pipeline_id,
        display_order,
        deal_id in (select deal_id from deal_history where valid_to is null and deal_status = 'Closed Won') as is_won
    from deal_history
    join working using (deal_stage_id)
)
select
    working.deal_stage_id,
    working.pipeline_id,
    working.stage_label,
    working.display_order,
    count(distinct deal_id) as reached_deals,
    count(distinct deal_id) filter (visits.display_order > working.display_order) as advanced_deals,
    count(distinct deal_id) filter (is_won) as won_deals,
    advanced_deals / nullif(reached_deals, 0) as advance_rate,
    won_deals / nullif(reached_deals, 0) as win_rate
from working
left join visits on visits.pipeline_id = working.pipeline_id and visits.display_order >= working.display_order
group by 1, 2, 3, 4
