"""Reports on the ingestion run log: recent runs, health, outages and row count reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import utc_date, utc_month, whole_seconds
from martwright.functions.decimals import ratio, sum_if
from martwright.operators.latest import first_per_key
from martwright.operators.quantiles import percentile, with_cumulative_counts
from martwright.operators.windows import RunningSum, with_windows
from martwright.sources.raw import read_raw


def get_recent_runs(run_log: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most recently completed log rows, ranked by recency, with their duration."""
    recency_order = [F.desc("completed_at"), "run_id", "status"]
    recent_runs = run_log.orderBy(*recency_order).limit(count)
    return recent_runs.select(
        F.row_number().over(Window.orderBy(*recency_order)).alias("recency"),
        *"run_id source_name target_table rows_loaded started_at completed_at".split(),
        whole_seconds("started_at", "completed_at").alias("duration_seconds"),
        "status",
        "error_message",
    )


def get_latest_run_records(run_log: DataFrame) -> DataFrame:
    """Return the latest log record for each run, with a ``failed`` flag."""
    runs = first_per_key(run_log, ["run_id"], [F.desc("completed_at"), "status"])
    return runs.withColumn("failed", F.col("status") != "success")


def compute_monthly_health(runs: DataFrame) -> DataFrame:
    """Compute failure rate, rows loaded, durations and latest error per target and month from deduplicated runs."""
    is_failed = F.col("failed")
    failure_sort_key = F.struct(
        -F.unix_micros("completed_at"), "run_id", "error_message"
    )
    stats_by_duration = runs.groupBy(
        "target_table",
        utc_month("started_at").alias("run_month"),
        whole_seconds("started_at", "completed_at").alias("duration"),
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(is_failed).alias("failed_runs"),
        sum_if(~is_failed, F.col("rows_loaded")).alias("rows_loaded"),
        F.min(F.when(is_failed, failure_sort_key)).alias("failure"),
    )
    group_keys = ["target_table", "run_month"]
    return (
        with_cumulative_counts(stats_by_duration, group_keys, "duration", "runs")
        .groupBy(group_keys)
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("failed_runs").alias("failed_runs"),
            ratio(F.sum("failed_runs"), F.sum("runs")).alias("failure_rate"),
            F.sum("rows_loaded").alias("rows_loaded"),
            percentile("duration", 95).alias("p95_duration_seconds"),
            F.max("duration").alias("max_duration_seconds"),
            F.min("failure")["error_message"].alias("last_error"),
        )
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures in a target's deduplicated runs, with its recovery time."""
    runs = runs.selectExpr(
        "target_table",
        "started_at",
        "run_id",
        "completed_at",
        "failed",
        "int(not failed) as ok",
    )
    running_counts = with_windows(
        runs, ["target_table"], ["started_at", "run_id"], successes=RunningSum("ok")
    )
    # Gaps and islands: a failure streak and the success that ends it have the same number of preceding successes.
    streaks = running_counts.groupBy(
        "target_table", F.col("successes") - F.col("ok")
    ).agg(
        F.min(F.struct("started_at", "run_id")).alias("first"),
        F.count_if("failed").alias("failed_runs"),
        F.max(F.when(~F.col("failed"), F.col("completed_at"))).alias("recovered_at"),
    )
    return streaks.where("failed_runs > 0").select(
        "target_table",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.started_at").alias("outage_start"),
        "failed_runs",
        "recovered_at",
        whole_seconds("first.started_at", "recovered_at").alias("outage_seconds"),
    )


def audit_loads(run_log: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Reconcile the row counts logged by successful runs with the raw rows ingested on each UTC day."""
    successful_runs = (
        run_log.where("status = 'success'")
        .select("run_id", "started_at", "rows_loaded")
        .distinct()
    )
    logged_counts = successful_runs.groupBy(
        utc_date("started_at").alias("load_date")
    ).agg(
        F.count("*").alias("successful_runs"), F.sum("rows_loaded").alias("logged_rows")
    )
    raw_counts = raw_products.groupBy(utc_date("_ingested_at").alias("load_date")).agg(
        F.count("*").alias("raw_rows")
    )
    daily_counts = logged_counts.join(raw_counts, "load_date", "full").fillna(0)
    return daily_counts.withColumn(
        "row_difference", F.col("raw_rows") - F.col("logged_rows")
    )


def run_log_report(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the most recently completed ingestion runs with their duration."""
    return get_recent_runs(read_raw(spark, data_dir, "ingestion_run_log"), count)


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingestion per target table and month: failures, rows, durations and the latest error."""
    return compute_monthly_health(
        get_latest_run_records(read_raw(spark, data_dir, "ingestion_run_log"))
    )


def run_log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive failed runs for each target table and how long recovery took."""
    return find_outages(
        get_latest_run_records(read_raw(spark, data_dir, "ingestion_run_log"))
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log with the raw products by day to detect duplicate or partial loads."""
    return audit_loads(
        read_raw(spark, data_dir, "ingestion_run_log"),
        read_raw(spark, data_dir, "raw_products"),
    )
