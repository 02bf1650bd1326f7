-- The movements of open value in the first quarter of 2026.
-- uses: month_start_states
with deals as (
    select
        coalesce(old.deal_status, 'Unknown') as was,
        new.deal_status as now,
        old.effective_amount as old_value,
        new.effective_amount as new_value
    from (from month_start_states where as_of_date = '2026-04-01') as new
    left join (from month_start_states where as_of_date = '2026-01-01') as old using (deal_id)
),
movements(movement, deals, amount) as (
    select 'start', count(*), sum(old_value) from deals where was = 'Open'
    union all select 'new', count(*), sum(new_value) from deals where was = 'Unknown' and now = 'Open'
    union all select 'reopened', count(*), sum(new_value) from deals where was like 'Closed%' and now = 'Open'
    union all select 'increased', count(*), sum(new_value - old_value) from deals
        where was = 'Open' and now = 'Open' and new_value > old_value
    union all select 'decreased', count(*), sum(new_value - old_value) from deals
        where was = 'Open' and now = 'Open' and new_value < old_value
    union all select 'won', count(*), -sum(old_value) from deals where was = 'Open' and now = 'Closed Won'
    union all select 'lost', count(*), -sum(old_value) from deals where was = 'Open' and now = 'Closed Lost'
    union all select 'closed_other', count(*), -sum(old_value) from deals where was = 'Open' and now = 'Closed Other'
    union all select 'end', count(*), sum(new_value) from deals where now = 'Open'
)
select movement, deals, coalesce(amount, 0) as amount from movements
