-- With rows arriving in extraction order, a record is on time if it was read before its day was due to close.
-- uses: described_deals
with arrivals as (
    select
        deal_id,
        changed_at,
        changed_at::date as change_date,
        (
            changed_at between timestamp '1970-01-01' and airbyte_extracted_at
            and airbyte_extracted_at < change_date + interval 3 days
        ) is true as on_time
    from described_deals
)
select
    change_date,
    count(distinct deal_id) filter (on_time) as changed_deals,
    count(*) filter (on_time) as on_time_rows,
    count(*) filter (not on_time) as late_rows,
    (change_date + interval 3 days <= (select max(changed_at) from arrivals where on_time)) is true as is_closed
from arrivals
group by change_date
