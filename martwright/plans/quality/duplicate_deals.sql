-- The deals that share their company and name with another.
-- uses: company_deals
select
    deal_id,
    company_id,
    trim(regexp_replace(lower(deal_name), '[\t-\r\x85\pZ]+', ' ', 'g')) as name_key,
    first_value(deal_id) over (partition by company_id, name_key order by created_at nulls last, deal_id)
        as original_deal_id,
    count(*) over (partition by company_id, name_key) as group_size,
    effective_amount
from company_deals
where deal_id is not null and company_id is not null and name_key != ''
qualify group_size > 1
