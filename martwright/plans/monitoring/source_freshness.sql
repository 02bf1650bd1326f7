-- The age and status of each source at three times.
-- uses: load_times
select
    source_table,
    checked_at,
    max_loaded_at,
    (epoch_us(checked_at) - epoch_us(max_loaded_at)) / 1e6 as age_seconds,
    case
        when age_seconds <= 86400 * if(source_table = 'raw_deals', 30, 7) then 'pass'
        when age_seconds <= 86400 * 30 or source_table = 'raw_deals' then 'warn'
        else 'error'
    end as status
from (
    select
        source_table,
        max(loaded_at) as max_loaded_at,
        unnest(['2026-05-01', '2026-05-15', '2026-06-15'])::timestamp as checked_at
    from load_times
    group by source_table
)
