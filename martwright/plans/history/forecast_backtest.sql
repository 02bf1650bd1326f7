-- For each month, the deals due at its start and the deals won by its end.
-- uses: month_start_states
with deals as (
    select
        (closing.as_of_date - interval 1 month)::date as forecast_month,
        opening.deal_status = 'Open' and date_trunc('month', opening.close_date) = forecast_month as is_due,
        closing.deal_status = 'Closed Won' and opening.deal_status is distinct from 'Closed Won' as is_won,
        opening.weighted_pipeline_amount as expected,
        closing.effective_amount as actual
    from month_start_states as closing
    left join month_start_states as opening
        on opening.deal_id = closing.deal_id and opening.as_of_date + interval 1 month = closing.as_of_date
)
select
    forecast_month,
    count(*) filter (is_due) as forecast_deals,
    sum(if(is_due, expected, 0)) as forecast_value,
    count(*) filter (is_won) as won_deals,
    sum(if(is_won, actual, 0)) as won_value,
    sum(if(is_due and is_won, actual, 0)) as won_as_forecast_value,
    forecast_value - won_value as forecast_error
from (select unnest(generate_series(date '2024-02-01', date '2026-04-01', interval 1 month))::date as forecast_month)
left join deals using (forecast_month)
group by forecast_month
