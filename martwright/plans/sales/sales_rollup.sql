-- The deals summarised at four levels.
-- uses: enriched_deals
select
    level,
    if(level >= 1, year(created_month)::int, null) as created_year,
    if(level >= 2, pipeline_id, null) as pipeline_id,
    if(level >= 3, deal_source, null) as deal_source,
    count(*) as deal_count,
    count(*) filter (is_closed) as closed_deal_count,
    count(*) filter (is_closed_won) as won_deal_count,
    sum(effective_amount) as total_effective_amount,
    sum(if(is_closed, 0, effective_amount)) as open_pipeline_amount,
    sum(if(is_closed, 0, weighted_pipeline_amount)) as weighted_open_pipeline_amount,
    sum(if(is_closed_won, effective_amount, 0)) as won_amount,
    won_deal_count / nullif(closed_deal_count, 0) as win_rate,
    (avg(effective_amount) filter (effective_amount != 0))::double as average_deal_amount
from (select *, unnest([0, 1, 2, 3]) as level from enriched_deals)
group by 1, 2, 3, 4
