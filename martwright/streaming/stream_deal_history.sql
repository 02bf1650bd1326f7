-- The stream ends with the same periods as the batch history.
-- uses: deal_history
select * exclude (version_no) from deal_history
