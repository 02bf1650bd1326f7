-- The ten most recently completed log rows.
-- uses: run_log
select
    row_number() over (order by completed_at desc, run_id, status)::int as recency,
    * exclude (status, error_message),
    (epoch_us(completed_at) - epoch_us(started_at)) // 1000000 as duration_seconds,
    status,
    error_message
from run_log
qualify recency <= 10
