-- The verdict on each response.
-- uses: parsed_responses
select response_id, run_id, source_rank, verdict, if(verdict = 'ok', len(products), null) as product_count
from parsed_responses
