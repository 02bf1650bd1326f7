-- Each typed deal row with its change time and the business columns that do not depend on the day.
-- uses: typed_deals
select
    *,
    coalesce(hs_last_modified_at, updated_at, airbyte_extracted_at) as changed_at,
    created_at::date as created_date,
    date_trunc('month', created_at)::date as created_month,
    date_trunc('month', close_at)::date as close_month,
    case
        when is_closed_won then 'Closed Won'
        when is_closed_lost then 'Closed Lost'
        when is_closed then 'Closed Other'
        else 'Open'
    end as deal_status,
    case when is_closed then 'Closed' else 'Open' end as open_closed_status,
    coalesce(amount, amount_in_home_currency, closed_amount, closed_amount_in_home_currency, 0) as effective_amount,
    coalesce(amount * deal_stage_probability, 0)::decimal(38, 9) as weighted_pipeline_amount
from typed_deals
