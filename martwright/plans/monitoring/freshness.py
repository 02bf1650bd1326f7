"""Freshness checks and historical load gap detection for the raw sources."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT, utc_midnight
from martwright.functions.dates import SECONDS_PER_DAY, elapsed_seconds, utc_date
from martwright.operators.freshness import FreshnessThresholds, check_freshness
from martwright.operators.stacking import union_with_label
from martwright.plans.deals.staging import cast_deals
from martwright.plans.steps import Outcome
from martwright.sources.raw import read_raw

FRESHNESS_LIMITS = {
    "raw_deals": FreshnessThresholds(warn_after=timedelta(days=30)),
    "raw_products": FreshnessThresholds(
        warn_after=timedelta(days=7), error_after=timedelta(days=30)
    ),
}
CHECK_TIMES = (RUN_AT, utc_midnight(2026, 5, 15), utc_midnight(2026, 6, 15))


def _get_load_times(source: str, df: DataFrame) -> DataFrame:
    if source == "raw_deals":
        return cast_deals(df, only=["airbyte_extracted_at"]).selectExpr(
            "airbyte_extracted_at as loaded_at"
        )
    return df.selectExpr("_ingested_at as loaded_at")


def _check_source_freshness(
    source: str, df: DataFrame, checked_at: Sequence[datetime]
) -> DataFrame:
    return check_freshness(
        _get_load_times(source, df), "loaded_at", FRESHNESS_LIMITS[source], checked_at
    )


def run_freshness_check(source: str, df: DataFrame, checked_at: datetime) -> Outcome:
    """Run the freshness check as a job step. The job continues on a warning and fails on an error."""
    result = _check_source_freshness(source, df, [checked_at]).first()
    if result.status == "pass":
        return Outcome("pass")
    age = (
        "of unknown age"
        if result.age_seconds is None
        else f"{result.age_seconds / SECONDS_PER_DAY:.1f} days old"
    )
    return Outcome(
        "warn" if result.status == "warn" else "fail", problems=(f"{source} is {age}",)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, checked_at: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check the age of each raw source's latest load against its warning and error thresholds."""
    checks = {
        source: _check_source_freshness(
            source, read_raw(spark, data_dir, source), checked_at
        )
        for source in FRESHNESS_LIMITS
    }
    return union_with_label("source_table", checks)


def freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day between a source's consecutive loads, and check them against its thresholds.

    Such a gap runs from the last load of one day to the first of a later one, so loads are aggregated to
    one row per day before sorting.
    """
    load_times = {
        source: _get_load_times(source, read_raw(spark, data_dir, source))
        for source in FRESHNESS_LIMITS
    }
    daily_loads = (
        union_with_label("source_table", load_times)
        .groupBy("source_table", utc_date("loaded_at"))
        .agg(F.min("loaded_at").alias("gap_end"), F.max("loaded_at").alias("last_load"))
    )
    gap_seconds = F.col("gap_seconds")
    statuses = (
        F.when(F.col("source_table") == source, thresholds.status(gap_seconds))
        for source, thresholds in FRESHNESS_LIMITS.items()
    )
    return (
        daily_loads.withColumn(
            "gap_start",
            F.lag("last_load").over(
                Window.partitionBy("source_table").orderBy("gap_end")
            ),
        )
        .withColumn("gap_seconds", elapsed_seconds("gap_start", "gap_end"))
        .where(gap_seconds > SECONDS_PER_DAY)
        .select(
            "source_table",
            "gap_start",
            "gap_end",
            "gap_seconds",
            F.coalesce(*statuses).alias("status"),
        )
    )
