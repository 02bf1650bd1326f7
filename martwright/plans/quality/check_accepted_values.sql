-- The raw flags and run statuses outside their lists.
select 'raw_deals' as table_name, name as column_name, value as rejected_value, count(*) as occurrences
from (
    unpivot raw_deals on
        archived, properties_hs_is_closed, properties_hs_is_closed_won, properties_hs_is_closed_lost,
        properties_hs_is_stalled
)
where value not in ('true', 'false')
group by all
union all
select 'ingestion_run_log', 'status', status, count(*)
from ingestion_run_log
where status not in ('success', 'failed')
group by all
