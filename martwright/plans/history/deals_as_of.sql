-- Each deal on 1 October 2025 and now.
-- uses: deal_history, month_start_states
select
    past.* exclude (valid_to, version_no, airbyte_raw_id, as_of_date),
    latest.deal_status as latest_status,
    latest.effective_amount as latest_effective_amount,
    latest.version_no - past.version_no as later_versions
from month_start_states as past
join deal_history as latest on latest.deal_id = past.deal_id and latest.valid_to is null
where as_of_date = '2025-10-01'
