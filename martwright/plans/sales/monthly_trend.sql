-- Growth, running value and trailing win rate per month.
-- uses: monthly_mart
select
    this.created_month,
    this.deals_created,
    this.total_pipeline_value,
    max(growth) filter (months_back = 1) as month_growth,
    max(growth) filter (months_back = 12) as year_growth,
    sum(earlier.total_pipeline_value) as running_value,
    sum(earlier.won_deals) filter (months_back < 3) / nullif(sum(earlier.closed_deals) filter (months_back < 3), 0)
        as trailing_win_rate
from monthly_mart as this
join lateral (
    select
        *,
        date_diff('month', created_month, this.created_month) as months_back,
        (this.total_pipeline_value - total_pipeline_value)::double / nullif(total_pipeline_value, 0)::double as growth
    from monthly_mart
) as earlier on months_back >= 0
group by 1, 2, 3
