-- The last word of the log on each run.
-- uses: run_log
select distinct on (run_id)
    *,
    status != 'success' as failed,
    (epoch_us(completed_at) - epoch_us(started_at)) // 1000000 as duration
from run_log
order by completed_at desc, status
