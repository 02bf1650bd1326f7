"""Sales over time: monthly trends and cohort win curves."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import months_apart
from martwright.functions.decimals import exact_subtract, ratio
from martwright.plans.deals.enrichment import WON, create_enriched_deals_view
from martwright.plans.deals.marts import compute_monthly_metrics
from martwright.plans.deals.measures import aggregate_deal_totals


def compute_monthly_trend(monthly_mart_df: DataFrame) -> DataFrame:
    """Compute growth, running total and trailing three-month win rate. Months without deals still count in each window."""
    # The mart has one row per calendar month, so an unpartitioned window is safe at any deal volume.
    month_window = Window.orderBy(
        F.year("created_month") * 12 + F.month("created_month")
    )
    trailing_window = month_window.rangeBetween(-2, 0)
    value = F.col("total_pipeline_value")

    def growth_rate(lag_months: int) -> Column:
        lagged_value = F.col(f"value_{lag_months}_back")
        return ratio(exact_subtract(value, lagged_value), lagged_value)

    lagged_values = {
        f"value_{n}_back": F.max(value).over(month_window.rangeBetween(-n, -n))
        for n in (1, 12)
    }
    monthly_df = monthly_mart_df.where("created_month is not null").withColumns(
        lagged_values
    )
    return monthly_df.select(
        "created_month",
        "deals_created",
        value,
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
        F.sum(value).over(month_window).alias("running_value"),
        ratio(
            F.sum("won_deals").over(trailing_window),
            F.sum("closed_deals").over(trailing_window),
        ).alias("trailing_win_rate"),
    )


def build_cohort_win_curves(deals_df: DataFrame) -> DataFrame:
    """Aggregate wins by creation-month cohort and months to win, with the cumulative share of the cohort won."""
    months_to_close = months_apart("created_month", "close_month")
    months_to_win = F.when(
        (F.col("deal_status") == WON) & (months_to_close >= 0), months_to_close
    ).alias("months_to_win")
    cohort_window = Window.partitionBy("created_month")
    return (
        aggregate_deal_totals(
            deals_df.where("created_month is not null"), "created_month", months_to_win
        )
        .withColumn("cohort_deals", F.sum("deal_count").over(cohort_window))
        .where("months_to_win is not null")
        .select(
            "created_month", "months_to_win", "cohort_deals", "deal_count", "won_amount"
        )
        .withColumnsRenamed({"deal_count": "won_deals", "won_amount": "won_value"})
        .withColumn(
            "cumulative_won_deals",
            F.sum("won_deals").over(cohort_window.orderBy("months_to_win")),
        )
        .withColumn(
            "cumulative_win_share", ratio("cumulative_won_deals", "cohort_deals")
        )
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year growth, the running total and the trailing win rate."""
    return compute_monthly_trend(
        compute_monthly_metrics(
            aggregate_deal_totals(
                create_enriched_deals_view(spark, data_dir), "created_month"
            )
        )
    )


def cohort_win_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly cohort's cumulative wins by months since deal creation."""
    return build_cohort_win_curves(create_enriched_deals_view(spark, data_dir))
