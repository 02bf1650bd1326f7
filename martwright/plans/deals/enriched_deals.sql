-- The preferred row of each deal with all business columns.
-- uses: described_deals
select distinct on (deal_id)
    deal_id, primary_company_id, primary_company_id_from_array, deal_name, deal_type, pipeline_id, deal_stage_id,
    deal_source, company_name, hubspot_owner_id, hubspot_team_id, project_type,
    created_at, updated_at, close_at, close_date, created_date, updated_at::date as updated_date,
    created_month, close_month,
    amount, amount_in_home_currency, closed_amount, closed_amount_in_home_currency, deal_stage_probability,
    is_archived, is_closed, is_closed_won, is_closed_lost, is_stalled, deal_status, open_closed_status,
    effective_amount, weighted_pipeline_amount,
    case
        when amount is null then 'No Amount'
        when amount < 5000 then 'Under 5k'
        when amount < 20000 then '5k - 20k'
        when amount < 50000 then '20k - 50k'
        else '50k+'
    end as amount_bucket,
    amount is not null as has_amount,
    company_name is not null as has_company,
    coalesce(primary_company_id, primary_company_id_from_array) is not null as has_company_association,
    close_at is not null as has_close_date,
    days_to_close, days_to_close_raw,
    (date '2026-05-01' - created_date)::int as deal_age_days,
    (close_date - created_date)::int as created_to_close_days,
    num_notes, num_contacted_notes, num_associated_contacts, notes_last_contacted_at,
    (date '2026-05-01' - notes_last_contacted_at::date)::int as days_since_last_contact,
    analytics_source, analytics_latest_source, airbyte_extracted_at
from described_deals
order by preference desc
