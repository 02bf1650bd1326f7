"""Streaming jobs that monitor ingestion: deal sync volume and failed ingestion runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import (
    MICROS_PER_DAY,
    elapsed_micros,
    utc_date,
    whole_seconds,
)
from martwright.plans.deals.staging import get_raw_columns, cast_deals
from martwright.sources.tables import KeyedTable, Table
from martwright.streaming.job import StatefulStreamJob, deduplicate_stream
from martwright.streaming.replay import replay
from martwright.workspace import new_scratch_path

INCIDENT_GAP = timedelta(hours=24)


class ExtractVolumeStream(StatefulStreamJob):
    """Counts distinct records per extraction date, and those extracted more than a day after their update."""

    source = "raw_deals"
    columns = get_raw_columns(
        ["airbyte_raw_id", "airbyte_extracted_at", "updated_at", "deal_id"]
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.days = Table(spark, f"{output}/extract_volume")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records_df = cast_deals(stream_df).selectExpr(
            "airbyte_raw_id",
            "airbyte_extracted_at",
            "updated_at",
            "deal_id is null as lacks_id",
        )
        return deduplicate_stream(records_df)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        is_late = elapsed_micros("updated_at", "airbyte_extracted_at") > MICROS_PER_DAY
        partial_metrics_df = batch_df.select(
            utc_date("airbyte_extracted_at").alias("extracted_date"),
            F.lit(1).alias("records"),
            F.col("lacks_id").cast("int").alias("null_id_records"),
            F.when(is_late, 1).otherwise(0).alias("late_records"),
            whole_seconds("updated_at", "airbyte_extracted_at").alias(
                "max_lag_seconds"
            ),
            F.col("airbyte_extracted_at").alias("last_extracted_at"),
        )
        if self.days.exists():
            partial_metrics_df = partial_metrics_df.unionByName(self.days.read())
        daily_metrics_df = partial_metrics_df.groupBy("extracted_date").agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", "null_id_records", "late_records")
            ),
            *(
                F.max(name).alias(name)
                for name in ("max_lag_seconds", "last_extracted_at")
            ),
        )
        self.days.replace(daily_metrics_df, tag)

    def read(self) -> DataFrame:
        return self.days.read()


class RunAlertsStream(StatefulStreamJob):
    """Maintains one alert per incident: a series of failures of one target table, each at most ``gap`` apart.

    Late failures are never dropped, and one that bridges two incidents merges them.
    """

    source = "ingestion_run_log"

    def __init__(self, spark: SparkSession, output: str, gap: timedelta = INCIDENT_GAP):
        super().__init__(spark, output)
        self.gap_micros = gap // timedelta(microseconds=1)
        self.alerts = KeyedTable(spark, f"{output}/run_alerts", ["target_table"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        failures_df = stream_df.where("status = 'failed'").select(
            "run_id", "target_table", "completed_at", "rows_loaded"
        )
        return deduplicate_stream(failures_df)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        failures_df = batch_df.selectExpr(
            "target_table",
            "completed_at as first_failed_at",
            "completed_at as last_failed_at",
            "1 as failed_runs",
            "rows_loaded as rows_at_risk",
            f"unix_micros(completed_at) - pmod(unix_micros(completed_at), {self.gap_micros + 1}) as incident",
        )
        # Failures in the same gap-sized time bucket share an incident. Pre-aggregating them bounds each
        # target's window partition by the number of buckets rather than the number of failures.
        spans_df = _merge_incident_spans(failures_df)
        if self.alerts.exists():
            spans_df = spans_df.unionByName(
                self.alerts.read().join(spans_df, "target_table", "left_semi")
            )
        target_window = Window.partitionBy("target_table").orderBy("first_failed_at")
        previous_max_failed_at = F.max("last_failed_at").over(
            target_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = spans_df.withColumn(
            "opens",
            elapsed_micros(previous_max_failed_at, "first_failed_at") > self.gap_micros,
        )
        self.alerts.upsert(
            _merge_incident_spans(
                flagged_df.withColumn(
                    "incident", F.count_if("opens").over(target_window)
                )
            ),
            tag,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def _merge_incident_spans(spans_df: DataFrame) -> DataFrame:
    incidents_df = spans_df.groupBy("target_table", "incident").agg(
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failed_runs").alias("failed_runs"),
        F.sum("rows_at_risk").alias("rows_at_risk"),
    )
    return incidents_df.drop("incident")


def stream_extract_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw deals through ``ExtractVolumeStream`` and return daily volume and lateness metrics."""
    return replay(ExtractVolumeStream(spark, new_scratch_path(spark)), data_dir)


def stream_run_alerts(
    spark: SparkSession, data_dir: str, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Replay the run log through ``RunAlertsStream`` and return one alert per incident."""
    return replay(RunAlertsStream(spark, new_scratch_path(spark), gap), data_dir)
