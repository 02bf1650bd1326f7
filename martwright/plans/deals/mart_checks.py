"""Reconcile the stored monthly mart against the deals and detect drift by month."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.functions.dates import to_utc_date
from martwright.functions.decimals import exact_subtract, zero
from martwright.plans.deals.enrichment import ENRICHMENT_INPUTS, enrich_deals
from martwright.plans.deals.incremental import (
    FIRST_BUILD_AT,
    get_or_create_mart,
    build_months_from_raw,
    refresh_recent_months,
)
from martwright.plans.deals.marts import (
    MonthlyMartTable,
    build_monthly_mart,
    reconcile_monthly_marts,
)
from martwright.plans.deals.staging import stage_deals
from martwright.sources.raw import read_raw
from martwright.workspace import materialize, new_scratch_path, run_concurrently

_COMPARED_MEASURES = """
    deals_created open_deals closed_deals won_deals lost_deals closed_other_deals
    total_pipeline_value weighted_pipeline_value
""".split()


def compare_months(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Classify each month as 'current', 'stale', 'missing' or 'orphaned'. Differences are rebuilt minus stored."""

    def pack_measures(mart_df: DataFrame, alias: str) -> DataFrame:
        return mart_df.select(
            "created_month", F.struct(*_COMPARED_MEASURES).alias(alias)
        )

    def value_difference(column: str) -> Column:
        return exact_subtract(
            F.coalesce(f"rebuilt.{column}", zero()),
            F.coalesce(f"stored.{column}", zero()),
        )

    comparison_df = (
        pack_measures(stored_df, "stored")
        .unionByName(pack_measures(rebuilt_df, "rebuilt"), allowMissingColumns=True)
        .groupBy("created_month")
        .agg(F.max("stored").alias("stored"), F.max("rebuilt").alias("rebuilt"))
    )
    state = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("rebuilt"), "orphaned")
        .when(F.col("stored") != F.col("rebuilt"), "stale")
        .otherwise("current")
    )
    return comparison_df.select(
        "created_month",
        state.alias("state"),
        F.col("stored.deals_created").alias("stored_deals"),
        F.col("rebuilt.deals_created").alias("rebuilt_deals"),
        (F.zeroifnull("rebuilt.won_deals") - F.zeroifnull("stored.won_deals")).alias(
            "won_difference"
        ),
        value_difference("total_pipeline_value").alias("value_difference"),
        value_difference("weighted_pipeline_value").alias("weighted_difference"),
    )


def monthly_reconcile(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    first_build_at: datetime = FIRST_BUILD_AT,
) -> DataFrame:
    """Reconcile a fully rebuilt and an incrementally refreshed monthly mart against the enriched deals."""
    raw_df = read_raw(spark, data_dir, "raw_deals")
    staged_df, incremental_mart = run_concurrently(
        spark,
        lambda: materialize(stage_deals(raw_df).select(ENRICHMENT_INPUTS)),
        lambda: get_or_create_mart(raw_df, None, first_build_at),
    )
    deals_df = enrich_deals(staged_df, to_utc_date(run_at))
    full_mart = MonthlyMartTable(spark, new_scratch_path(spark))
    full_mart.replace(build_monthly_mart(deals_df, run_at))
    rebuilt_df = full_mart.read()
    refresh_recent_months(incremental_mart, rebuilt_df)
    result_df = reconcile_monthly_marts(
        deals_df,
        {
            "monthly_mart": rebuilt_df,
            "monthly_mart_incremental": incremental_mart.read(),
        },
    )
    return result_df.withColumn("matches", F.size("differences") == 0).drop(
        "differences"
    )


def monthly_mart_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
    first_build_at: datetime = FIRST_BUILD_AT,
) -> DataFrame:
    """Compare a one-month lookback refresh with a full rebuild to show which months it leaves stale."""
    raw_df = read_raw(spark, data_dir, "raw_deals")
    rebuilt_df, mart = run_concurrently(
        spark,
        lambda: materialize(build_months_from_raw(raw_df, run_at)),
        lambda: get_or_create_mart(raw_df, output, first_build_at),
    )
    refresh_recent_months(mart, rebuilt_df)
    return compare_months(mart.read(), rebuilt_df)
