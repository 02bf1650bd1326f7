-- The version that each deal stood at on each month start.
-- uses: deal_history
select *
from (
    select
        *,
        unnest(generate_series(timestamp '2024-02-01', timestamp '2026-05-01', interval 1 month))::date as as_of_date
    from deal_history
)
where valid_from <= as_of_date and (valid_to is null or valid_to > as_of_date)
