-- The pushes and pulls of each deal's planned close date.
-- uses: deal_history
with plans as (
    select *, close_date - lag(close_date) over (partition by deal_id order by valid_from) as shift
    from deal_history
    where deal_status = 'Open' and close_date is not null
)
select
    deal_id,
    count(*) filter (shift > 0) as pushes,
    count(*) filter (shift < 0) as pulls,
    sum(greatest(shift, 0))::bigint as pushed_days,
    arg_min(close_date, valid_from) as first_close_date,
    arg_max(close_date, valid_from) as last_close_date,
    sum(shift)::int as net_slip_days,
    latest_status
from plans
join (select deal_id, deal_status as latest_status from deal_history where valid_to is null) using (deal_id)
group by deal_id, latest_status
having pushes > 0
