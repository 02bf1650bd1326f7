-- The companies by value won.
-- uses: company_deals
select
    company_id,
    count(*) as deal_count,
    count(*) filter (is_closed_won) as won_deals,
    sum(if(is_closed_won, effective_amount, 0)) as won_value,
    sum(if(is_closed, 0, effective_amount)) as open_value,
    min(created_date) as first_created_date,
    max(close_date) filter (is_closed_won) as last_won_date,
    row_number() over richest_first as value_rank,
    (sum(won_value) over richest_first)::double / nullif(sum(won_value) over (), 0)::double as cumulative_won_share
from company_deals
where company_id is not null
group by company_id
window richest_first as (order by won_value desc, company_id)
