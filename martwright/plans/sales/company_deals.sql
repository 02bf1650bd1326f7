-- The enriched deals with the company that each counts for, if any.
-- uses: enriched_deals
select *, coalesce(nullif(primary_company_id, ''), nullif(primary_company_id_from_array, '')) as company_id
from enriched_deals
