-- The run log with one more row for each run that it lacks.
-- uses: source_fallback, run_log
select * from run_log
union all
select
    run_id,
    'public_product_api',
    'products',
    coalesce(product_count, 0),
    min(requested_at) at time zone 'UTC',
    max(received_at) at time zone 'UTC',
    status,
    if(status = 'failed', 'No source gave a usable answer; the last one ended in ' || last_error, null)
from source_fallback
join product_responses using (run_id)
anti join run_log using (run_id)
group by run_id, product_count, status, last_error
