-- The stream ends with the same deals as batch staging.
-- uses: stg_deals
select * from stg_deals
