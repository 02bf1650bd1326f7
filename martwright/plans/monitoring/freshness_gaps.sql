-- Consecutive load times that lie more than a day apart.
-- uses: load_times
select
    source_table,
    lag(loaded_at) over (partition by source_table order by loaded_at) as gap_start,
    loaded_at as gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 as gap_seconds,
    case
        when gap_seconds <= 86400 * if(source_table = 'raw_deals', 30, 7) then 'pass'
        when gap_seconds <= 86400 * 30 or source_table = 'raw_deals' then 'warn'
        else 'error'
    end as status
from load_times
qualify gap_seconds > 86400
