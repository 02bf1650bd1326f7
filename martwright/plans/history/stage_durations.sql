-- The stays in each stage and their length in days.
-- uses: stage_entries
with stays as (
    select
        to_stage_id as deal_stage_id,
        (lead(epoch_us(valid_from)) over (partition by deal_id order by valid_from) - epoch_us(valid_from))
            / 864e8 as days
    from stage_entries
)
select
    deal_stage_id,
    count(days) as finished_stays,
    count(*) - count(days) as ongoing_stays,
    avg(days) as average_days,
    list(days order by days nulls last)[(finished_stays + 1) // 2] as median_days,
    list(days order by days nulls last)[(finished_stays * 9 + 9) // 10] as p90_days
from stays
group by deal_stage_id
