"""Finalize each day's deal changes after the allowed lateness, and route late rows to a side table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import SECONDS_PER_DAY, utc_date
from martwright.operators.latest import first_per_key
from martwright.operators.stacking import union_with_label
from martwright.plans.deals.staging import CHANGE_TIME_COLUMNS, from_raw
from martwright.sources.tables import KeyedTable
from martwright.streaming.job import StatefulStreamJob
from martwright.streaming.replay import replay_in_order
from martwright.workspace import new_scratch_path

ALLOWED_LATENESS = timedelta(days=2)

_RECORD_COLUMNS = ["_airbyte_raw_id", "id", "change_date", "changed_at"]


class DailyChangesStream(StatefulStreamJob):
    """Assigns each extracted record to a daily UTC window by change time. A window closes ``delay`` after it ends.

    The watermark evicts the state of closed windows, so only the last few days are retained. Rows are deduplicated
    by record id. Each record is either counted in its day or routed in full to the side table with a reason:

    - 'undated': its extraction time is missing or earlier than its change time. Such a row could
      advance the watermark into the future and close windows prematurely.
    - 'extracted_late': it was extracted after its window was due to close.
    - 'delivered_late': it was extracted on time, but reached the stream after its window had closed. The
      watermark starts at the Unix epoch, so days before 1970 are always closed.
    """

    source = "raw_deals"

    def __init__(
        self, spark: SparkSession, output: str, delay: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, output)
        self.delay_seconds = int(delay.total_seconds())
        self.changes = KeyedTable(
            spark, f"{output}/daily_deal_changes", ["_airbyte_raw_id"]
        )
        self.late_rows = KeyedTable(
            spark, f"{output}/late_extracts", ["_airbyte_raw_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union the records accepted by the watermark with all input rows, since it drops late rows silently."""
        extracted_at = from_raw("airbyte_extracted_at")
        is_undated = extracted_at.isNull() | (extracted_at < F.col("changed_at"))
        is_late = F.unix_seconds(extracted_at) >= self._closing_second()
        classified_df = (
            stream_df.withColumn(
                "changed_at", F.coalesce(*map(from_raw, CHANGE_TIME_COLUMNS))
            )
            .withColumn("change_date", utc_date("changed_at"))
            .withColumn(
                "reason", F.when(is_undated, "undated").when(is_late, "extracted_late")
            )
        )
        accepted_df = (
            classified_df.where("reason is null")
            .withWatermark("changed_at", f"{self.delay_seconds} seconds")
            .groupBy(
                F.window("changed_at", "1 day"), "_airbyte_raw_id", "id", "change_date"
            )
            .agg(F.max("changed_at").alias("changed_at"))
        )
        return union_with_label(
            "is_taken",
            {False: classified_df, True: accepted_df.select(_RECORD_COLUMNS)},
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        accepted_df = batch_df.where("is_taken").select(_RECORD_COLUMNS)
        # The watermark accepts or drops whole days, so a day with input rows but no accepted rows was dropped.
        day_statuses = (
            batch_df.where("reason is null")
            .groupBy(F.unix_date("change_date"))
            .agg(F.max("is_taken"))
            .collect()
        )
        dropped_dates = [
            F.date_from_unix_date(F.lit(day))
            for day, is_accepted in day_statuses
            if not is_accepted
        ]
        is_dropped_date = F.col("change_date").isin(dropped_dates)
        reason = F.coalesce("reason", F.when(is_dropped_date, "delivered_late"))
        late_df = (
            batch_df.where("not is_taken")
            .drop("is_taken")
            .withColumn("reason", reason)
            .where("reason is not null")
        )
        if dropped_dates and self.changes.exists():
            late_df = late_df.join(
                self.changes.read_all_writes().where(is_dropped_date),
                "_airbyte_raw_id",
                "left_anti",
            )
        self.late_rows.upsert(
            first_per_key(late_df, ["_airbyte_raw_id"], ["reason"]), tag
        )
        self.changes.upsert(accepted_df, tag)

    def read(self) -> DataFrame:
        """Return each day's counts of changed deals, on-time records and late records, and whether it is closed."""
        changes_df = self.changes.read()
        max_event_seconds = changes_df.agg(F.max(F.unix_seconds("changed_at"))).first()[
            0
        ]
        records_df = changes_df.select("change_date", "id").unionByName(
            self.late_rows.read().select("change_date", "reason"),
            allowMissingColumns=True,
        )
        daily_counts_df = records_df.groupBy("change_date").agg(
            F.count_distinct("id").alias("changed_deals"),
            F.count_if(F.isnull("reason")).alias("on_time_rows"),
            F.count("reason").alias("late_rows"),
        )
        return daily_counts_df.withColumn(
            "is_closed",
            (self._closing_second() <= F.lit(max_event_seconds)).eqNullSafe(True),
        )

    def _closing_second(self) -> Column:
        return (
            F.unix_date("change_date").cast("bigint") + 1
        ) * SECONDS_PER_DAY + self.delay_seconds


def stream_late_extracts(
    spark: SparkSession, data_dir: str, delay: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Replay the raw deals in extraction order through ``DailyChangesStream`` and return the daily summary."""
    job = DailyChangesStream(spark, new_scratch_path(spark), delay)
    return replay_in_order(job, data_dir, from_raw("airbyte_extracted_at"))
