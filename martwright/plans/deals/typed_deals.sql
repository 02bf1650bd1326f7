-- Each distinct raw deal row, typed. Of two rows, staging prefers the one with the higher preference.
-- uses: deal_values
with readable as (
    select record, map(list(column_name), list(value)) as value_of
    from (select distinct record, column_name, value from deal_values)
    group by record
),
typed as (
    select
        _airbyte_raw_id as airbyte_raw_id,
        value_of['_airbyte_extracted_at']::timestamp as airbyte_extracted_at,
        value_of['_airbyte_generation_id']::bigint as airbyte_generation_id,
        id as deal_id,
        contacts as contact_ids_json,
        companies as company_ids_json,
        case when json_type(try_cast(companies as json), '$[0]') not in ('ARRAY', 'OBJECT')
            then try_cast(companies as json) ->> '$[0]' end as primary_company_id_from_array,
        properties_hs_primary_associated_company as primary_company_id,
        value_of['createdat']::timestamp as created_at,
        value_of['updatedat']::timestamp as updated_at,
        value_of['properties_hs_lastmodifieddate']::timestamp as hs_last_modified_at,
        value_of['properties_closedate']::timestamp as close_at,
        close_at::date as close_date,
        properties_dealname as deal_name,
        properties_dealtype as deal_type,
        properties_pipeline as pipeline_id,
        properties_dealstage as deal_stage_id,
        properties_deal_source as deal_source,
        properties_company_name as company_name,
        properties_company_code__sync_ as company_code,
        properties_hubspot_owner_id as hubspot_owner_id,
        properties_hubspot_team_id as hubspot_team_id,
        properties_project_code as project_code,
        properties_project_name as project_name,
        properties_project_type as project_type,
        value_of['properties_amount']::decimal(38, 9) as amount,
        value_of['properties_amount_in_home_currency']::decimal(38, 9) as amount_in_home_currency,
        value_of['properties_hs_closed_amount']::decimal(38, 9) as closed_amount,
        value_of['properties_hs_closed_amount_in_home_currency']::decimal(38, 9) as closed_amount_in_home_currency,
        value_of['properties_hs_forecast_amount']::decimal(38, 9) as forecast_amount,
        value_of['properties_hs_projected_amount']::decimal(38, 9) as projected_amount,
        value_of['properties_hs_predicted_amount']::decimal(38, 9) as predicted_amount,
        value_of['properties_hs_deal_stage_probability']::decimal(38, 9) as deal_stage_probability,
        value_of['archived']::boolean as is_archived,
        value_of['properties_hs_is_closed']::boolean as is_closed,
        value_of['properties_hs_is_closed_won']::boolean as is_closed_won,
        value_of['properties_hs_is_closed_lost']::boolean as is_closed_lost,
        value_of['properties_hs_is_stalled']::boolean as is_stalled,
        value_of['properties_days_to_close']::bigint as days_to_close,
        value_of['properties_hs_days_to_close_raw']::decimal(38, 9) as days_to_close_raw,
        value_of['properties_num_notes']::bigint as num_notes,
        value_of['properties_num_contacted_notes']::bigint as num_contacted_notes,
        value_of['properties_num_associated_contacts']::bigint as num_associated_contacts,
        value_of['properties_notes_last_updated']::timestamp as notes_last_updated_at,
        value_of['properties_notes_last_contacted']::timestamp as notes_last_contacted_at,
        value_of['properties_notes_next_activity_date']::timestamp as notes_next_activity_at,
        properties_hs_analytics_source as analytics_source,
        properties_hs_analytics_latest_source as analytics_latest_source,
        properties as properties_json,
        line_items as line_items_json,
        properties_hs_object_id as hs_object_id,
        properties_spoc as spoc,
        properties_t_client as t_client
    from (select distinct * from raw_deals)
    left join readable on record = _airbyte_raw_id
)
select
    *,
    row_number() over (
        order by
            airbyte_extracted_at nulls first, updated_at nulls first, hs_last_modified_at nulls first, airbyte_raw_id
    ) as preference
from typed
