-- The owners of each team by value won.
-- uses: enriched_deals
select
    hubspot_team_id,
    hubspot_owner_id,
    count(*) as deal_count,
    count(*) filter (is_closed) as closed_deals,
    count(*) filter (is_closed_won) as won_deals,
    won_deals / nullif(closed_deals, 0) as win_rate,
    sum(if(is_closed_won, effective_amount, 0)) as won_value,
    sum(if(is_closed, 0, weighted_pipeline_amount)) as weighted_open_value,
    rank() over (partition by hubspot_team_id order by won_value desc)::int as team_rank,
    won_value::double / nullif(sum(won_value) over (partition by hubspot_team_id), 0)::double as team_share
from enriched_deals
group by hubspot_team_id, hubspot_owner_id
