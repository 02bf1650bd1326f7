"""Maintain a table of current deals by upserting batches of raw rows."""

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from martwright.defaults import utc_midnight
from martwright.operators.merge import describe_merge, filter_newer_rows
from martwright.plans.deals.staging import (
    REPORTED_COLUMNS,
    VERSION_COLUMNS,
    VERSION_ORDER,
    extracted_before,
    cast_deals,
)
from martwright.sources.raw import read_raw
from martwright.sources.tables import KeyedTable
from martwright.workspace import cached, materialize, new_scratch_path, run_concurrently

LAST_LOAD_AT = utc_midnight(2026, 2, 15)


def merge_deals(
    deals_table: KeyedTable, batch_df: DataFrame, tag: str | None = None
) -> None:
    """Stage a raw batch and upsert it into ``deals_table``. Only new deals and newer versions are written."""
    updates_df = filter_newer_rows(
        deals_table, cast_deals(batch_df, only=VERSION_COLUMNS), VERSION_ORDER
    )
    deals_table.upsert(cast_deals(updates_df), tag)


class DealLoader:
    """Maintains two tables under ``output``: current deals with all staged columns, and rows without a deal ID."""

    def __init__(self, spark: SparkSession, output: str):
        self.current = KeyedTable(spark, f"{output}/current_deals", ["deal_id"])
        self.without_id = KeyedTable(
            spark, f"{output}/deals_without_id", ["_airbyte_raw_id"]
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a raw batch without restaging the stored deals. The merge is idempotent."""
        run_concurrently(
            batch_df.sparkSession,
            lambda: merge_deals(self.current, batch_df.where("id is not null")),
            lambda: self.without_id.upsert(batch_df.where("id is null").distinct()),
        )

    def describe(self, batch_df: DataFrame) -> DataFrame:
        """Return the current deals with their ``merge_action`` for the most recently merged batch."""
        return describe_merge(
            self.current, cast_deals(batch_df.where("id is not null"), only=["deal_id"])
        )

    def merge_and_describe(self, batch_df: DataFrame) -> DataFrame:
        """Run ``merge`` and ``describe`` on a batch that is expensive to compute, such as a large table's new rows.

        The batch is computed once and cached on executor disks with its input partitioning.
        """
        with cached(batch_df, StorageLevel.DISK_ONLY):
            # Materialize the IDs because the result outlives the cache. This also warms the cache for both writes.
            ids_df = materialize(batch_df.select("id"))
            self.merge(batch_df)
        return self.describe(ids_df)


def deal_merge_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_load_at: datetime = LAST_LOAD_AT,
) -> DataFrame:
    """Merge the rows extracted since the last load into the current deals, and report each deal's merge action.

    Rows with a missing or unparseable extraction time are treated as new. If ``output`` has no table yet,
    the older rows are loaded first.
    """
    raw_df = read_raw(spark, data_dir, "raw_deals")
    loader = DealLoader(spark, output or new_scratch_path(spark))
    if not loader.current.exists():
        loader.merge(raw_df.where(extracted_before(last_load_at)))
    batch_df = raw_df.where(~extracted_before(last_load_at))
    return loader.merge_and_describe(batch_df).selectExpr(
        *REPORTED_COLUMNS, "merge_action"
    )
