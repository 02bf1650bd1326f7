"""Backfill missed refreshes of the monthly mart and record what each run would have published."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT, utc_midnight
from martwright.functions.dates import utc_date
from martwright.operators.latest import latest_per_key
from martwright.plans.deals.incremental import refresh_recent_months
from martwright.plans.deals.marts import MonthlyMartTable, compute_monthly_metrics
from martwright.plans.deals.measures import (
    rebase_ages,
    aggregate_epoch_totals,
    sum_total_columns,
)
from martwright.plans.deals.staging import VERSION_COLUMNS, VERSION_ORDER, cast_deals
from martwright.plans.steps import Journal, Outcome, Step, format_run_name, run_steps
from martwright.sources.raw import read_raw
from martwright.sources.tables import Table
from martwright.workspace import new_scratch_path

MISSED_RUNS = (
    utc_midnight(2026, 2, 1),
    utc_midnight(2026, 3, 1),
    utc_midnight(2026, 4, 1),
    RUN_AT,
)


def build_monthly_marts(raw_df: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Build a full monthly mart for each of ``run_times`` in one scan, identified by ``mart_updated_at``.

    Each run includes the rows extracted before its run time; the last run includes all rows. A row is valid
    from the first run that includes it until a higher-ranked version of the same deal supersedes it.
    """
    run_times = sorted(run_times)
    eligible_runs = (
        F.when(F.col("airbyte_extracted_at") < F.lit(run_at), i)
        for i, run_at in enumerate(run_times[:-1])
    )
    extracts_df = cast_deals(raw_df, only=VERSION_COLUMNS).withColumn(
        "first_run", F.coalesce(*eligible_runs, F.lit(len(run_times) - 1))
    )
    newer_versions_window = (
        Window.partitionBy("deal_id")
        .orderBy(*map(F.desc_nulls_last, VERSION_ORDER))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_ranges_df = (
        latest_per_key(extracts_df, ["deal_id", "first_run"], VERSION_ORDER)
        .withColumn(
            "last_run",
            F.coalesce(
                F.min("first_run").over(newer_versions_window), F.lit(len(run_times))
            )
            - 1,
        )
        .where("first_run <= last_run")
    )
    totals_df = (
        aggregate_epoch_totals(
            cast_deals(run_ranges_df), "first_run", "last_run", "created_month"
        )
        .withColumn("run", F.explode(F.sequence("first_run", "last_run")))
        .groupBy(
            F.get(F.lit(run_times), "run").alias("mart_updated_at"), "created_month"
        )
        .agg(*sum_total_columns())
    )
    return compute_monthly_metrics(
        rebase_ages(totals_df, utc_date("mart_updated_at")), "mart_updated_at"
    )


def backfill_monthly_mart(
    raw_df: DataFrame,
    output: str,
    run_times: Sequence[datetime],
    until: datetime | None = None,
) -> DataFrame:
    """Replay lookback refreshes in order and return a snapshot of the mart after each, identified by ``run_at``.

    Completed runs are skipped, so a backfill that was interrupted or stopped at ``until`` resumes
    where it left off. The raw data is read once for all runs.
    """
    spark = raw_df.sparkSession
    mart = MonthlyMartTable(spark, output)
    history_table = Table(spark, f"{output}/monthly_mart_runs")
    builds_table = Table(spark, f"{output}/_runs/monthly_builds")
    runs = {format_run_name(run_at): run_at for run_at in sorted(run_times)}
    if not builds_table.is_tagged(" ".join(runs)):
        builds_table.replace(build_monthly_marts(raw_df, run_times), tag=" ".join(runs))

    def refresh_mart(run_at: datetime) -> Outcome:
        refresh_recent_months(
            mart, builds_table.read().where(F.col("mart_updated_at") == F.lit(run_at))
        )
        snapshot_df = mart.read().select(F.lit(run_at).alias("run_at"), "*")
        history_table.append(snapshot_df.hint("rebalance"), tag=format_run_name(run_at))
        return Outcome("pass", row_count=len(mart.partition_values()))

    steps = [Step(name, partial(refresh_mart, run_at)) for name, run_at in runs.items()]
    run_steps(
        steps,
        Journal(spark, f"{output}/_runs/monthly_mart"),
        until and format_run_name(until),
    )
    return history_table.read()


def monthly_mart_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime] = MISSED_RUNS,
) -> DataFrame:
    """Backfill missed monthly mart refreshes, stopping halfway and resuming, and return each run's output."""
    raw_df = read_raw(spark, data_dir, "raw_deals")
    output = output or new_scratch_path(spark)
    backfill_monthly_mart(
        raw_df, output, run_times, until=sorted(run_times)[(len(run_times) - 1) // 2]
    )
    return backfill_monthly_mart(raw_df, output, run_times)
