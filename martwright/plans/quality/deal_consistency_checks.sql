-- Each deal and rule that it breaks.
-- uses: enriched_deals
with verdicts as (
    select
        deal_id, deal_status, effective_amount, hubspot_owner_id,
        is_closed_won and is_closed_lost as won_and_lost,
        deal_status in ('Closed Won', 'Closed Lost') and open_closed_status = 'Open' as decided_but_open,
        is_closed and not has_close_date as closed_without_date,
        close_date < created_date as closed_before_created,
        effective_amount < 0 as negative_amount,
        deal_stage_probability < 0 or deal_stage_probability > 1 as probability_out_of_range,
        not has_amount and effective_amount != 0 as value_not_weighted
    from enriched_deals
)
select deal_id, name as rule_name, deal_status, effective_amount, hubspot_owner_id
from (unpivot verdicts on columns(* exclude (deal_id, deal_status, effective_amount, hubspot_owner_id)))
where value
