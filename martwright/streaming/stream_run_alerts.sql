-- The failures of each target, split wherever more than 24 hours pass between two.
-- uses: run_log
with failures as (
    select *, completed_at > lag(completed_at) over in_time + interval 24 hours as opens
    from (select distinct * from run_log where status = 'failed')
    window in_time as (partition by target_table order by completed_at)
)
select
    target_table,
    min(completed_at) as first_failed_at,
    max(completed_at) as last_failed_at,
    count(*) as failed_runs,
    sum(rows_loaded)::bigint as rows_at_risk
from (
    select *, count(*) filter (opens) over (partition by target_table order by completed_at) as incident
    from failures
)
group by target_table, incident
