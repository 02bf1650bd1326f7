-- The snapshot's rows and deals after each run.
-- uses: snapshot_runs
select
    run_no,
    coalesce(sum(len(versions)), 0)::bigint as total_snapshot_rows,
    count(*) filter (len(versions) > 0) as distinct_deals,
    count(current_from) as current_rows,
    total_snapshot_rows - current_rows as historical_rows,
    distinct_deals - current_rows as deleted_deals
from (select unnest([1, 2, 3]) as run_no)
left join snapshot_runs using (run_no)
group by run_no
