-- What each snapshot run did to each deal that it met.
-- uses: snapshot_runs
select run_no, deal_id, change_type, previous_valid_from, source_updated_at
from snapshot_runs
where change_type is not null
