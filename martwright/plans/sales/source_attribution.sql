-- Deals and won value per channel by first and by latest touch.
-- uses: enriched_deals
with roles as (
    select
        *,
        channel is not distinct from analytics_source as is_first,
        channel is not distinct from analytics_latest_source as is_latest
    from (select distinct *, unnest([analytics_source, analytics_latest_source]) as channel from enriched_deals)
)
select
    channel,
    count(*) filter (is_first) as first_touch_deals,
    count(*) filter (is_latest) as latest_touch_deals,
    sum(if(is_first and is_closed_won, effective_amount, 0)) as first_touch_won_value,
    sum(if(is_latest and is_closed_won, effective_amount, 0)) as latest_touch_won_value,
    count(*) filter (is_first and is_latest) as kept_deals
from roles
group by channel
