-- The monthly mart over all rows.
-- uses: monthly_builds
select * from monthly_builds where mart_updated_at = '2026-05-01'
