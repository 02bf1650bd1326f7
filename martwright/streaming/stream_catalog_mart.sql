-- The stream ends with the same categories as a full build.
-- uses: catalog_mart
select * exclude (mart_updated_at) from catalog_mart
