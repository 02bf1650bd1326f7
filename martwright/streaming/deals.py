"""Streaming jobs over raw deal extracts: the current deals, the monthly mart and the version history.

Late data is never dropped, so the results match the batch models regardless of arrival order.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.functions.dates import to_utc_date
from martwright.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small
from martwright.operators.latest import latest_per_key
from martwright.operators.stacking import union_with_label
from martwright.operators.windows import Lead, with_windows
from martwright.plans.deals.enrichment import VALUE_INPUTS
from martwright.plans.deals.incremental import MONTHLY_INPUTS
from martwright.plans.deals.marts import compute_monthly_metrics
from martwright.plans.deals.measures import (
    TOTAL_COLUMNS,
    rebase_ages,
    aggregate_epoch_totals,
)
from martwright.plans.deals.staging import (
    REPORTED_COLUMNS,
    VERSION_COLUMNS,
    VERSION_ORDER,
    get_raw_columns,
    cast_deals,
)
from martwright.plans.history.versions import (
    STATE_COLUMNS,
    get_timestamped_extracts,
    with_state,
)
from martwright.sources.tables import KeyedTable, Table
from martwright.streaming.job import StreamJob
from martwright.streaming.replay import replay
from martwright.streaming.winners import (
    SortedTable,
    build_pushdown_filter,
    get_new_max_rows,
    with_previous_max,
)
from martwright.workspace import materialize, new_scratch_path

_HISTORY_INPUTS = [
    "pipeline_id",
    "deal_stage_id",
    "close_at",
    "hubspot_owner_id",
    "hubspot_team_id",
    *VALUE_INPUTS,
]


class CurrentVersionsJob(StreamJob):
    """Base class for jobs that process only rows that become a deal's latest version, as tracked in the state store."""

    source = "raw_deals"
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_previous_max(
            cast_deals(stream_df, only=VERSION_COLUMNS), ["deal_id"], VERSION_ORDER
        )

    def _new_versions(self, batch_df: DataFrame) -> DataFrame:
        return cast_deals(get_new_max_rows(batch_df, ["deal_id"], VERSION_ORDER))


class LatestDealsStream(CurrentVersionsJob):
    """Maintains the latest version of every deal, with all staged columns, without reading the target table."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.deals = KeyedTable(spark, f"{output}/current_deals", ["deal_id"])

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if self.deals.is_tagged(tag):
            self._new_versions(batch_df).write.format("noop").mode("overwrite").save()
        else:
            self.deals.upsert(self._new_versions(batch_df), tag)

    def read(self) -> DataFrame:
        return self.deals.read()


class MonthlyMartStream(CurrentVersionsJob):
    """Maintains the monthly mart incrementally by adding new deal versions and retracting superseded ones.

    Each month stores its running ``totals``, which stay valid when the job restarts on a different day.
    """

    columns = MONTHLY_INPUTS

    def __init__(self, spark: SparkSession, output: str, today: date | None = None):
        """Ages are computed as of ``today``, which defaults to each batch's UTC processing date."""
        super().__init__(spark, output)
        self.today = today
        self.deals = SortedTable(spark, f"{output}/monthly_mart_deals", ["deal_id"])
        self.mart = Table(spark, f"{output}/monthly_mart")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.deals.upsert(self._settle(self._new_versions(batch_df)), tag)
        changes_df = union_with_label(
            "sign", {1: self.deals.last_upsert(), -1: self.deals.last_replaced()}
        )
        signed_totals_df = aggregate_epoch_totals(changes_df, "created_month", "sign")
        if self.mart.exists():
            signed_totals_df = signed_totals_df.unionByName(
                self.mart.read().selectExpr("created_month", "1 as sign", "totals.*")
            )
        monthly_totals_df = (
            signed_totals_df.groupBy("created_month")
            .agg(
                *(
                    F.expr(f"sum(if(sign > 0, {total}, -{total})) as {total}")
                    for total in TOTAL_COLUMNS
                )
            )
            .where("deal_count > 0")
            .withColumn("totals", F.struct(*TOTAL_COLUMNS))
        )
        today = F.lit(self.today or to_utc_date(datetime.now(UTC)))
        self.mart.replace(
            compute_monthly_metrics(rebase_ages(monthly_totals_df, today), "totals"),
            tag,
        )

    def read(self) -> DataFrame:
        return self.mart.read().drop("totals")


class DealHistoryStream(StreamJob):
    """Maintains the SCD Type 2 history of every deal. Late-arriving versions are inserted by change time."""

    source = "raw_deals"
    columns = get_raw_columns([*VERSION_COLUMNS, *_HISTORY_INPUTS])

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        # The window functions already sort each partition by these keys.
        self.history = SortedTable(
            spark, f"{output}/deal_history", ["deal_id", "valid_from"], presorted=True
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        extracts_df = with_state(get_timestamped_extracts(batch_df)).selectExpr(
            "valid_from", *VERSION_COLUMNS, *STATE_COLUMNS
        )
        # Sorting the files by deal lets the scan for skewed keys skip the Parquet pages of other deals.
        extracts_df = self._settle(extracts_df.sortWithinPartitions("deal_id"))
        stored_by_label = (
            {True: materialize(self._periods_reached_by(extracts_df))}
            if self.history.exists()
            else {}
        )
        periods_df = with_windows(
            union_with_label("is_stored", {False: extracts_df, **stored_by_label}),
            ["deal_id"],
            ["valid_from"],
            step=lambda df: latest_per_key(
                df, self.history.keys, [*VERSION_ORDER, "is_stored"]
            ),
            from_storage=True,
            valid_to=Lead("valid_from"),
            next_is_stored=Lead("is_stored"),
        )
        # A stored period changes only when a new version comes directly after it.
        changed_df = periods_df.where("not is_stored or not next_is_stored")
        self.history.upsert(changed_df.drop("is_stored", "next_is_stored"), tag)

    def read(self) -> DataFrame:
        return self.history.read().selectExpr(
            "deal_id", "valid_from", "valid_to", "airbyte_raw_id", *STATE_COLUMNS
        )

    def _periods_reached_by(self, extracts_df: DataFrame) -> DataFrame:
        """Return the stored periods that are open or end at or after their deal's earliest new version.

        An unmerged scan is enough. Any superseded row it returns is either deduplicated in favor of its replacement,
        or precedes the period in which the new versions begin and so is not directly followed by one.
        """

        def ends_at_or_after(micros: Column) -> Column:
            return F.isnull("valid_to") | (
                F.col("valid_to") >= F.timestamp_micros(micros)
            )

        earliest_df = materialize(
            extracts_df.groupBy("deal_id").agg(
                F.unix_micros(F.min("valid_from")).alias("earliest")
            )
        )
        pushdown_filter = build_pushdown_filter(
            earliest_df,
            lambda deal_id, micros: (F.col("deal_id") == deal_id)
            & ends_at_or_after(F.lit(micros)),
        )
        stored_df = self.history.read_all_writes().where(pushdown_filter)
        joined_df = stored_df.join(
            broadcast_if_small(earliest_df, MAX_BROADCAST_KEYS), "deal_id"
        )
        return joined_df.where(ends_at_or_after(F.col("earliest"))).drop(
            "valid_to", "earliest"
        )


def stream_latest_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw deals through ``LatestDealsStream`` and return the current deals."""
    return replay(
        LatestDealsStream(spark, new_scratch_path(spark)), data_dir
    ).selectExpr(REPORTED_COLUMNS)


def stream_monthly_mart(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Replay the raw deals through ``MonthlyMartStream`` and return the monthly mart."""
    return replay(
        MonthlyMartStream(spark, new_scratch_path(spark), to_utc_date(run_at)), data_dir
    )


def stream_deal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw deals through ``DealHistoryStream`` and return the version history."""
    return replay(DealHistoryStream(spark, new_scratch_path(spark)), data_dir)
