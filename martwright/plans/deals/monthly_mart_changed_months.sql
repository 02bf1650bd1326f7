-- The full mart, with the months that the last week's rows left alone stamped by the earlier run.
-- uses: described_deals, monthly_mart
with staged_in_either_run as (
    (select distinct on (deal_id) * from described_deals order by preference desc)
    union all
    (
        select distinct on (deal_id) *
        from described_deals
        where airbyte_extracted_at < '2026-04-24'
        order by preference desc
    )
),
touched as (
    select created_month from staged_in_either_run group by airbyte_raw_id, created_month having count(*) = 1
)
select
    * exclude (average_deal_age_days, average_days_since_last_contact, mart_updated_at),
    if(
        exists (from touched where touched.created_month is not distinct from monthly_mart.created_month),
        mart_updated_at,
        timestamp '2026-04-24'
    ) as mart_updated_at
from monthly_mart
