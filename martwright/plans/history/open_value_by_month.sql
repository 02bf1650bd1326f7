-- The open deals on each month start, per sales process.
-- uses: month_start_states
select
    as_of_date,
    pipeline_id,
    count(*) as open_deals,
    sum(effective_amount) as open_value,
    sum(weighted_pipeline_amount) as weighted_open_value
from month_start_states
where open_closed_status = 'Open'
group by all
