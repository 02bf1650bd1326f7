-- Ingestion per target table and month.
-- uses: final_runs
select
    target_table,
    date_trunc('month', started_at)::date as run_month,
    count(*) as runs,
    count(*) filter (failed) as failed_runs,
    failed_runs / runs as failure_rate,
    sum(if(failed, 0, rows_loaded))::bigint as rows_loaded,
    list(duration order by duration)[(runs * 95 + 99) // 100] as p95_duration_seconds,
    max(duration) as max_duration_seconds,
    first(error_message order by completed_at desc, run_id) filter (failed) as last_error
from final_runs
group by target_table, run_month
