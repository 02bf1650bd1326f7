-- The first usable response of each run, and the failures before it.
-- uses: response_validation
with chosen as (
    select distinct on (run_id) * from response_validation where verdict = 'ok' order by source_rank, response_id
),
failures as (
    select
        run_id,
        count(*) as failed_attempts,
        last(tried.verdict order by tried.source_rank, tried.response_id) as last_error
    from response_validation as tried
    left join chosen using (run_id)
    where chosen.response_id is null
        or (tried.source_rank, tried.response_id) < (chosen.source_rank, chosen.response_id)
    group by run_id
)
select
    run_id,
    if(response_id is null, 'failed', 'success') as status,
    response_id,
    source_rank,
    product_count,
    coalesce(failed_attempts, 0) as failed_attempts,
    last_error
from chosen full join failures using (run_id)
