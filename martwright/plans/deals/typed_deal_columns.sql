-- The 29 raw deal columns whose text stands for a time, a decimal, an integer or a flag.
select unnest(column_names) as column_name, target_type
from (
    values
        ('timestamp', [
            '_airbyte_extracted_at', 'createdat', 'updatedat', 'properties_createdate', 'properties_hs_createdate',
            'properties_hs_lastmodifieddate', 'properties_closedate', 'properties_notes_last_updated',
            'properties_notes_last_contacted', 'properties_notes_next_activity_date'
        ]),
        ('decimal', [
            'properties_amount', 'properties_amount_in_home_currency', 'properties_hs_closed_amount',
            'properties_hs_closed_amount_in_home_currency', 'properties_hs_forecast_amount',
            'properties_hs_projected_amount', 'properties_hs_predicted_amount',
            'properties_hs_deal_stage_probability', 'properties_hs_days_to_close_raw'
        ]),
        ('bigint', [
            '_airbyte_generation_id', 'properties_days_to_close', 'properties_num_notes',
            'properties_num_contacted_notes', 'properties_num_associated_contacts'
        ]),
        ('boolean', [
            'archived', 'properties_hs_is_closed', 'properties_hs_is_closed_won', 'properties_hs_is_closed_lost',
            'properties_hs_is_stalled'
        ])
) as types(target_type, column_names)
