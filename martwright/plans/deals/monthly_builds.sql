-- A full build of the monthly mart at each run time, from the rows known then. The last run knows all rows.
-- uses: described_deals
with known as (
    select distinct on (run_at, deal_id) *
    from (
        select
            *,
            unnest(['2026-02-01', '2026-02-15', '2026-03-01', '2026-04-01', '2026-05-01'])::timestamp as run_at
        from described_deals
    )
    where airbyte_extracted_at < run_at or run_at = '2026-05-01'
    order by preference desc
)
select
    created_month,
    count(*) as deals_created,
    count(*) filter (is_closed is not true) as open_deals,
    count(*) filter (is_closed) as closed_deals,
    count(*) filter (deal_status = 'Closed Won') as won_deals,
    count(*) filter (deal_status = 'Closed Lost') as lost_deals,
    count(*) filter (deal_status = 'Closed Other') as closed_other_deals,
    sum(effective_amount) as total_pipeline_value,
    sum(weighted_pipeline_amount) as weighted_pipeline_value,
    (avg(effective_amount) filter (effective_amount != 0))::double as average_deal_value,
    avg(run_at::date - created_date) as average_deal_age_days,
    avg(run_at::date - notes_last_contacted_at::date) as average_days_since_last_contact,
    won_deals / nullif(closed_deals, 0) as win_rate,
    lost_deals / nullif(closed_deals, 0) as loss_rate,
    run_at as mart_updated_at
from known
group by run_at, created_month
