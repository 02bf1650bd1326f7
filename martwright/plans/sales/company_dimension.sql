-- Each linked company with the commonest name and code among the deals whose main company it is.
-- uses: stg_deals, deal_associations
with links as (
    select
        associated_id as company_id,
        is_primary,
        company_name,
        company_code,
        trim(regexp_replace(lower(company_name), '[\t-\r\x85\pZ]+', ' ', 'g')) as name_key
    from deal_associations
    join stg_deals using (deal_id)
    where kind = 'company'
),
names as (
    select distinct on (company_id) company_id, company_name, name_key
    from links
    where is_primary and name_key != ''
    order by
        count(*) over (partition by company_id, name_key) desc, name_key,
        count(*) over (partition by company_id, company_name) desc, company_name
),
codes as (
    select distinct on (company_id) company_id, company_code
    from links
    where is_primary and company_code != ''
    order by count(*) over (partition by company_id, company_code) desc, company_code
)
select
    company_id, company_name, name_key, company_code, linked_deals, primary_deals,
    greatest(count(name_key) over (partition by name_key) - 1, 0) as namesakes
from (
    select company_id, count(*) as linked_deals, count(*) filter (is_primary) as primary_deals from links group by all
)
left join names using (company_id)
left join codes using (company_id)
