-- The ids in each deal's three JSON arrays, and its primary company.
-- uses: stg_deals, company_deals
with arrays as (
    select
        deal_id,
        unnest(['company', 'contact', 'line_item']) as kind,
        json_extract(try_cast(unnest([company_ids_json, contact_ids_json, line_items_json]) as json), '$[*]')
            as elements
    from stg_deals
),
links as (
    select deal_id, kind, element ->> '$' as associated_id, element_no
    from (select *, unnest(elements) as element, generate_subscripts(elements, 1)::int as element_no from arrays)
    where regexp_full_match(element, '".*|-?\d+')
    union all
    select deal_id, 'company', primary_company_id, null from stg_deals
)
select
    deal_id,
    kind,
    associated_id,
    min(element_no) as element_no,
    (kind = 'company' and associated_id = company_id) is true as is_primary
from links
join company_deals using (deal_id)
where associated_id != ''
group by all
