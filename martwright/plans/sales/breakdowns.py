"""Metrics for the current deals, overall and by year and source, size, marketing channel and stage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.functions.decimals import ratio, sum_if
from martwright.operators.joins import skew_aware_lookup
from martwright.operators.quantiles import median, with_cumulative_counts
from martwright.plans.deals.enrichment import WON, create_enriched_deals_view
from martwright.plans.deals.measures import (
    aggregate_deal_totals,
    sum_total_columns,
    with_averages,
)
from martwright.sources.raw import read_raw
from martwright.workspace import materialize

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The sketch's relative rank error within a group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_summary_metrics(deals_df: DataFrame) -> DataFrame:
    """Return one row of overall deal counts, amounts, averages and rates, even for empty input."""
    return with_averages(aggregate_deal_totals(deals_df)).select(
        "deal_count",
        "open_deal_count",
        "won_deal_count",
        "lost_deal_count",
        "total_effective_amount",
        "total_weighted_pipeline_amount",
        "open_pipeline_amount",
        "won_amount",
        "average_deal_amount",
        "average_deal_age_days",
        "closed_won_rate",
        "closed_lost_rate",
    )


def build_rollup(deals_df: DataFrame) -> DataFrame:
    """Roll up totals by year, sales pipeline and source. ``level`` is the number of dimensions grouped by.

    Rates and averages are computed from each level's own totals. Deals are pre-aggregated at the finest grain,
    so the rollup only expands a small number of rows.
    """
    dimensions = ["created_year", "pipeline_id", "deal_source"]
    base_totals_df = aggregate_deal_totals(
        deals_df.withColumn("created_year", F.year("created_month")), *dimensions
    )
    level = (len(dimensions) - F.bit_count(F.grouping_id())).alias("level")
    return with_averages(
        base_totals_df.rollup(dimensions).agg(level, *sum_total_columns())
    ).selectExpr(
        "level",
        *dimensions,
        *"deal_count closed_deal_count won_deal_count total_effective_amount".split(),
        *"open_pipeline_amount weighted_open_pipeline_amount won_amount".split(),
        "closed_won_rate as win_rate",
        "average_deal_amount",
    )


def compare_buckets(deals_df: DataFrame) -> DataFrame:
    """Compute counts, value, win rate and exact median days to win per amount bucket and deal type."""
    group_keys = ["amount_bucket", "deal_type"]
    days_to_win = F.when(
        F.col("deal_status") == WON, F.col("created_to_close_days")
    ).alias("days_to_win")
    histogram_df = aggregate_deal_totals(deals_df, *group_keys, days_to_win).select(
        *group_keys,
        "days_to_win",
        "deal_count",
        "closed_deal_count",
        "won_deal_count",
        "total_effective_amount",
    )
    return (
        with_cumulative_counts(histogram_df, group_keys, "days_to_win", "deal_count")
        .groupBy(group_keys)
        .agg(
            F.sum("deal_count").alias("deal_count"),
            F.sum("closed_deal_count").alias("closed_deals"),
            F.sum("won_deal_count").alias("won_deals"),
            ratio(F.sum("won_deal_count"), F.sum("closed_deal_count")).alias(
                "win_rate"
            ),
            F.sum("total_effective_amount").alias("total_value"),
            median("days_to_win").alias("median_days_to_win"),
        )
    )


def estimate_amount_quantiles(deals_df: DataFrame) -> DataFrame:
    """Estimate quantiles of non-zero amounts per sales pipeline and status. Each is an actual deal amount."""
    group_keys = ["pipeline_id", "deal_status"]
    amount = F.col("effective_amount")
    amounts_df = materialize(deals_df.where(amount != 0).select(*group_keys, amount))
    approx_quantiles = F.percentile_approx(
        amount.cast("double"), list(AMOUNT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates_df = amounts_df.groupBy(group_keys).agg(
        approx_quantiles.alias("estimates")
    )
    # The sketch uses doubles, which can lose precision, so look up the original decimal amounts.
    decimal_quantiles = (
        F.min(F.when(amount.cast("double") >= F.col("estimates")[index], amount)).alias(
            name
        )
        for index, name in enumerate(AMOUNT_QUANTILES)
    )
    return (
        skew_aware_lookup(amounts_df, estimates_df, group_keys)
        .groupBy(group_keys)
        .agg(F.count("*").alias("deal_count"), *decimal_quantiles)
    )


def attribute_to_channels(deals_df: DataFrame) -> DataFrame:
    """Compute deal counts and won value per channel under first-touch and last-touch attribution."""
    touches_df = aggregate_deal_totals(
        deals_df, "analytics_source", "analytics_latest_source"
    ).selectExpr(
        "stack(2, true, analytics_source, false, analytics_latest_source) as (is_first, channel)",
        "analytics_source <=> analytics_latest_source as is_kept",
        "deal_count",
        "won_amount",
    )
    is_first_touch = F.col("is_first")
    deal_count = F.col("deal_count")
    won_amount = F.col("won_amount")
    return touches_df.groupBy("channel").agg(
        sum_if(is_first_touch, deal_count).alias("first_touch_deals"),
        sum_if(~is_first_touch, deal_count).alias("latest_touch_deals"),
        sum_if(is_first_touch, won_amount).alias("first_touch_won_value"),
        sum_if(~is_first_touch, won_amount).alias("latest_touch_won_value"),
        sum_if(is_first_touch & F.col("is_kept"), deal_count).alias("kept_deals"),
    )


def map_stages(deals_df: DataFrame, stages_df: DataFrame) -> DataFrame:
    """Aggregate deal counts and value per sales pipeline and stage, and join them to the stage lookup table."""
    lookup_df = stages_df.withColumnRenamed("pipeline_id", "listed_pipeline_id")
    totals_df = aggregate_deal_totals(deals_df, "pipeline_id", "deal_stage_id")
    return totals_df.join(lookup_df, "deal_stage_id", "left").selectExpr(
        *"pipeline_id deal_stage_id pipeline_label stage_label display_order".split(),
        """case
            when deal_stage_id is null then 'no_stage'
            when listed_pipeline_id is null then 'unlisted'
            when listed_pipeline_id = pipeline_id then 'mapped'
            else 'mismatch'
        end as mapping_state""",
        "deal_count",
        "total_effective_amount as total_value",
        "total_weighted_pipeline_amount as weighted_value",
    )


def sales_overview(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report the top-level sales KPIs: open, won and lost deal counts, amounts and rates."""
    return compute_summary_metrics(create_enriched_deals_view(spark, data_dir, run_at))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll sales up to subtotals and a grand total, recomputing rates and averages at each level."""
    return build_rollup(create_enriched_deals_view(spark, data_dir))


def amount_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deal size buckets by count, value, win rate and time to win."""
    return compare_buckets(create_enriched_deals_view(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail deal amounts, since a few outliers would distort an average."""
    return estimate_amount_quantiles(create_enriched_deals_view(spark, data_dir))


def source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-touch and last-touch attribution of deals and won value to marketing channels."""
    return attribute_to_channels(create_enriched_deals_view(spark, data_dir))


def deal_stage_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deals by stage label, flagging stage ids that are missing from the lookup or belong to another pipeline."""
    return map_stages(
        create_enriched_deals_view(spark, data_dir),
        read_raw(spark, data_dir, "deal_stages"),
    )
