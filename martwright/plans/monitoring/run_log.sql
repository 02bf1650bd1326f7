-- The run log with its times in UTC.
select * replace (started_at at time zone 'UTC' as started_at, completed_at at time zone 'UTC' as completed_at)
from ingestion_run_log
