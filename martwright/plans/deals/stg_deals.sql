-- The preferred row of each deal.
-- uses: typed_deals
select distinct on (deal_id) * exclude (hs_object_id, spoc, t_client, preference)
from typed_deals
order by preference desc
