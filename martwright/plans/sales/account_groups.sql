-- Each deal's account, found by passing the lowest deal id along the links until nothing changes.
-- uses: deal_associations, enriched_deals
with recursive links as (
    select 'deal ' || deal_id as deal, kind || ' ' || associated_id as party
    from deal_associations
    where kind != 'line_item'
),
edges(node, neighbour) as (select deal, party from links union all select party, deal from links),
reached(node, lowest) using key (node) as (
    select 'deal ' || deal_id, deal_id from enriched_deals where deal_id is not null
    union all
    select neighbour, min(reached.lowest)
    from reached
    join edges using (node)
    left join recurring.reached as known on known.node = neighbour
    where known.lowest is null or reached.lowest < known.lowest
    group by neighbour
)
select
    deal_id,
    lowest as group_id,
    count(*) over (partition by lowest) as group_deals,
    sum(effective_amount) over (partition by lowest) as group_value
from enriched_deals
join reached on node = 'deal ' || deal_id
