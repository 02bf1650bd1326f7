-- The stream ends with the same months as a full build.
-- uses: monthly_mart
select * exclude (mart_updated_at) from monthly_mart
