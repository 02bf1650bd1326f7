-- The streaks of failed runs: those of a target that the same success follows.
-- uses: final_runs
with followed as (
    select
        *,
        first_value(if(failed, null, struct_pack(run_id, completed_at)) ignore nulls) over (
            partition by target_table order by started_at, run_id rows between current row and unbounded following
        ) as recovery
    from final_runs
)
select
    target_table,
    first(run_id order by started_at, run_id) as first_run_id,
    min(started_at) as outage_start,
    count(*) as failed_runs,
    recovery.completed_at as recovered_at,
    (epoch_us(recovered_at) - epoch_us(outage_start)) // 1000000 as outage_seconds
from followed
where failed
group by target_table, recovery
