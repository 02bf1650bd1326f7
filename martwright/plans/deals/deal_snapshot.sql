-- The versions that the snapshot runs opened, each ended by the next run that changed or lost the deal.
-- uses: snapshot_runs, typed_deals
with periods as (
    select
        airbyte_raw_id,
        source_updated_at as valid_from,
        lead(coalesce(source_updated_at, run_at)) over (partition by deal_id order by run_no) as valid_to
    from snapshot_runs
    where change_type in ('new', 'returned', 'changed', 'vanished')
)
select
    deal_id, hs_object_id, primary_company_id, primary_company_id_from_array, company_name, company_code,
    deal_name, deal_type, pipeline_id, deal_stage_id, deal_source, hubspot_owner_id, hubspot_team_id,
    project_code, project_name, project_type, spoc, t_client,
    amount, amount_in_home_currency, closed_amount, closed_amount_in_home_currency,
    forecast_amount, projected_amount, predicted_amount, deal_stage_probability,
    is_archived, is_closed, is_closed_won, is_closed_lost, is_stalled,
    created_at, updated_at, hs_last_modified_at, close_at, close_date, days_to_close, days_to_close_raw,
    num_notes, num_contacted_notes, num_associated_contacts,
    notes_last_updated_at, notes_last_contacted_at, notes_next_activity_at,
    analytics_source, analytics_latest_source,
    valid_from as snapshot_updated_at,
    md5(deal_id || '|' || epoch_us(valid_from)) as scd_id,
    valid_from as scd_updated_at,
    valid_from,
    valid_to
from periods
join typed_deals using (airbyte_raw_id)
