-- The failures of each test of the deal models and the snapshot.
-- uses: stg_deals, enriched_deals, sales_mart, monthly_mart, deal_snapshot
with declared(model, test_name, tested) as (
    values
        ('stg_deals', 'not_null', ['deal_id', 'pipeline_id', 'deal_stage_id']),
        ('stg_deals', 'unique', ['deal_id']),
        ('enriched_deals', 'not_null', ['deal_id', 'deal_status']),
        ('enriched_deals', 'unique', ['deal_id']),
        ('enriched_deals', 'accepted_values', ['deal_status', 'open_closed_status']),
        ('sales_mart', 'not_null', ['pipeline_id', 'deal_stage_id', 'deal_status', 'deal_count']),
        ('sales_mart', 'accepted_values', ['deal_status', 'open_closed_status']),
        ('monthly_mart', 'not_null', ['created_month', 'deals_created']),
        ('monthly_mart', 'unique', ['created_month']),
        ('deal_snapshot', 'not_null', ['deal_id', 'valid_from', 'scd_id']),
        ('deal_snapshot', 'unique', ['scd_id'])
),
tests as (select model, unnest(tested) as column_name, test_name from declared),
records(model, record) as (
    select 'stg_deals', to_json(stg_deals) from stg_deals
    union all select 'enriched_deals', to_json(enriched_deals) from enriched_deals
    union all select 'sales_mart', to_json(sales_mart) from sales_mart
    union all select 'monthly_mart', to_json(monthly_mart) from monthly_mart
    union all select 'deal_snapshot', to_json(deal_snapshot) from deal_snapshot
),
found as (
    select tests.*, record ->> column_name as value, count(record) as occurrences
    from tests
    left join records using (model)
    group by all
)
select
    model,
    column_name,
    test_name,
    sum(
        case
            when value is null then if(test_name = 'not_null', occurrences, 0)
            when test_name = 'not_null' then 0
            when test_name = 'unique' then (occurrences > 1)::int
            when column_name = 'deal_status'
                then (value not in ('Open', 'Closed Won', 'Closed Lost', 'Closed Other'))::int
            else (value not in ('Open', 'Closed'))::int
        end
    )::bigint as failures,
    if(failures = 0, 'pass', 'fail') as status
from found
group by model, column_name, test_name
