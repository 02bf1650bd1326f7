-- An early build, overlaid with the latest build's months from one before its last month on.
-- uses: monthly_builds, monthly_mart
with early as (select * from monthly_builds where mart_updated_at = '2026-02-15')
select distinct on (created_month) *
from (
    select * from early
    union all
    select * from monthly_mart where created_month + interval 1 month >= (select max(created_month) from early)
)
order by mart_updated_at desc
