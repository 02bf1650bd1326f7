-- Each owner's open deals that are overdue, stalled or out of contact.
-- uses: enriched_deals
select
    deal_id,
    hubspot_owner_id,
    row_number() over (partition by hubspot_owner_id order by effective_amount desc, deal_id) as owner_rank,
    effective_amount,
    deal_age_days,
    days_since_last_contact,
    (close_date < '2026-05-01') is true as overdue,
    (coalesce(days_since_last_contact, deal_age_days) > 30) is true as out_of_contact,
    is_stalled is true as stalled
from enriched_deals
where deal_id is not null and deal_status = 'Open' and is_archived is not true
    and (overdue or out_of_contact or stalled)
