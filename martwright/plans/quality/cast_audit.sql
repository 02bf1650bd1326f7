-- The null, readable and unreadable rows of each typed deal column.
-- uses: typed_deal_columns, deal_values
with commonest as (
    select distinct on (column_name) column_name, text as commonest_unreadable
    from deal_values
    where value is null
    group by column_name, text
    order by count(*) desc, text
)
select
    column_name,
    target_type,
    (select count(*) from raw_deals) - count(text) as null_rows,
    count(value) as readable_rows,
    count(text) - count(value) as unreadable_rows,
    commonest_unreadable
from typed_deal_columns
left join deal_values using (column_name, target_type)
left join commonest using (column_name)
group by column_name, target_type, commonest_unreadable
