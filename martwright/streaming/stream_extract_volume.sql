-- The distinct records of each extraction day.
-- uses: typed_deals
select
    airbyte_extracted_at::date as extracted_date,
    count(*) as records,
    count(*) - count(deal_id) as null_id_records,
    count(*) filter (airbyte_extracted_at > updated_at + interval 24 hours) as late_records,
    max(epoch_us(airbyte_extracted_at) - epoch_us(updated_at)) // 1000000 as max_lag_seconds,
    max(airbyte_extracted_at) as last_extracted_at
from typed_deals
group by all
