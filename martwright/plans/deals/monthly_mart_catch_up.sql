-- What the mart holds after each of four monthly look-back runs.
-- uses: monthly_builds
with builds as (select * from monthly_builds where day(mart_updated_at) = 1),
written as (
    select *
    from builds
    where mart_updated_at = '2026-02-01'
        or (
            exists (from builds where mart_updated_at = '2026-02-01' and created_month is not null)
            and created_month + interval 1 month >= (
                select max(created_month) from builds as earlier where earlier.mart_updated_at < builds.mart_updated_at
            )
        )
)
select distinct on (run_at, created_month) *
from (
    select unnest(generate_series(mart_updated_at, timestamp '2026-05-01', interval 1 month)) as run_at, *
    from written
)
order by mart_updated_at desc
