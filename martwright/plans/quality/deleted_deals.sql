-- The staged deals without a row of the latest or an unknown sync generation.
-- uses: typed_deals, enriched_deals
select
    deal_id, airbyte_extracted_at as last_extracted_at, deal_status, effective_amount, weighted_pipeline_amount,
    hubspot_owner_id
from enriched_deals
anti join (
    select deal_id
    from typed_deals
    qualify airbyte_generation_id is null or airbyte_generation_id = max(airbyte_generation_id) over ()
) using (deal_id)
where deal_id is not null
