-- The catalog that the product job publishes, if it gets that far.
-- uses: catalogs, product_elt_run
select * exclude (origin), (select count(distinct run_id) from product_responses) as logged_runs
from catalogs
where origin = 'ingested' and (select status from product_elt_run where step = 'staging') = 'pass'
