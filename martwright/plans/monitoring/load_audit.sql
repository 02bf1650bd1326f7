-- Logged against stored product rows per day.
-- uses: run_log
with entries(load_date, runs, logged, found) as (
    select started_at::date, 1, rows_loaded, 0 from (select distinct * from run_log) where status = 'success'
    union all
    select (_ingested_at at time zone 'UTC')::date, 0, 0, 1 from raw_products
)
select
    load_date,
    sum(runs)::bigint as successful_runs,
    sum(logged)::bigint as logged_rows,
    sum(found)::bigint as raw_rows,
    raw_rows - logged_rows as row_difference
from entries
group by load_date
