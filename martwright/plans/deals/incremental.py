"""Two incremental refresh strategies for the monthly mart.

The *lookback* refresh recomputes only the most recent months, so changes to older deals are not reflected
until a full rebuild. The *changed-months* refresh maintains a table of current deals alongside the mart and
recomputes every month affected by a batch, so it always reconciles.
"""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT, utc_midnight
from martwright.functions.dates import to_utc_date, utc_month
from martwright.operators.reconcile import ReconciliationError
from martwright.plans.deals.enrichment import ENRICHMENT_INPUTS, enrich_deals
from martwright.plans.deals.marts import (
    MonthlyMartTable,
    build_monthly_mart,
    find_monthly_mismatches,
)
from martwright.plans.deals.merge import merge_deals
from martwright.plans.deals.staging import (
    VERSION_COLUMNS,
    extracted_before,
    get_raw_columns,
    stage_deals,
)
from martwright.sources.landing import list_landed_files, filter_to_new_files
from martwright.sources.raw import read_raw
from martwright.sources.tables import KeyedTable, Table
from martwright.workspace import materialize, new_scratch_path

FIRST_BUILD_AT = utc_midnight(2026, 2, 15)
WEEK_BEFORE_RUN = RUN_AT - timedelta(days=7)

# Raw columns required to select a deal's latest version and aggregate it into the monthly mart.
MONTHLY_INPUTS = get_raw_columns([*VERSION_COLUMNS, *ENRICHMENT_INPUTS])


def refresh_recent_months(mart: MonthlyMartTable, monthly_df: DataFrame) -> None:
    """Overwrite partitions starting one month before the latest stored month, or write all if the mart is new.

    Stored months are never deleted. If the mart exists but has no non-null month, nothing is written. Spark
    pushes the cutoff filter below the aggregation in ``monthly_df``, so earlier months are not computed.
    """
    if not mart.exists():
        mart.replace(monthly_df)
        return
    stored_months = [month for month in mart.partition_values() if month]
    if stored_months:
        cutoff = F.add_months(F.lit(max(stored_months)).cast("date"), -1)
        mart.replace_partitions(monthly_df.where(F.col("created_month") >= cutoff))


def refresh_changed_months(
    mart: MonthlyMartTable,
    deals_table: KeyedTable,
    batch_df: DataFrame,
    run_at: datetime,
) -> None:
    """Upsert a raw batch into ``deals_table``, then overwrite or delete the affected month partitions.

    A change to a deal's creation month affects both the old and the new month. If the mart is out of sync
    because a run stopped between its two writes, all months are overwritten.
    """
    # The merge is idempotent and a rerun may include new rows, so each attempt gets a unique tag.
    tag = f"{run_at.isoformat()} {uuid.uuid4().hex}"
    was_in_sync = mart.is_tagged(deals_table.latest().tag)
    merge_deals(deals_table, batch_df.select(MONTHLY_INPUTS), tag)
    monthly_df = build_monthly_mart(
        enrich_deals(deals_table.read(), to_utc_date(run_at)), run_at
    )
    if not was_in_sync:
        mart.replace(monthly_df, tag)
        return
    changes_df = deals_table.last_replaced().union(deals_table.last_upsert())
    # Safe to collect: there is at most one row per month, regardless of how many deals changed.
    changed_months = [
        month
        for (month,) in changes_df.select(utc_month("created_at").cast("string"))
        .distinct()
        .collect()
    ]
    month = F.col("created_month").cast("string")
    is_changed = month.isin(changed_months) | (
        month.isNull() & F.lit(None in changed_months)
    )
    mart.replace_partitions(
        monthly_df.where(is_changed), emptied=changed_months, tag=tag
    )


def build_months_from_raw(raw_df: DataFrame, run_at: datetime) -> DataFrame:
    """Compute the full monthly mart from raw rows."""
    return build_monthly_mart(
        enrich_deals(stage_deals(raw_df.select(MONTHLY_INPUTS)), to_utc_date(run_at)),
        run_at,
    )


def get_or_create_mart(
    raw_df: DataFrame, output: str | None, first_build_at: datetime
) -> MonthlyMartTable:
    """Return the mart in ``output``, building it from rows extracted before ``first_build_at`` if it is missing."""
    mart = MonthlyMartTable(
        raw_df.sparkSession, output or new_scratch_path(raw_df.sparkSession)
    )
    if not mart.exists():
        mart.replace(
            build_months_from_raw(
                raw_df.where(extracted_before(first_build_at)), first_build_at
            )
        )
    return mart


def monthly_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
    first_build_at: datetime = FIRST_BUILD_AT,
) -> DataFrame:
    """Refresh the most recent months of the stored monthly mart and return the full mart.

    If ``output`` has no mart yet, it is first built from the rows extracted before ``first_build_at``.
    """
    raw_df = read_raw(spark, data_dir, "raw_deals")
    mart = get_or_create_mart(raw_df, output, first_build_at)
    refresh_recent_months(mart, build_months_from_raw(raw_df, run_at))
    return mart.read()


def monthly_mart_changed_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
    first_build_at: datetime = WEEK_BEFORE_RUN,
) -> DataFrame:
    """Refresh only the months affected by the latest batch of raw rows, and reconcile the mart.

    The batch is everything that landed since the last reconciled refresh, regardless of extraction time. If
    ``output`` has no mart yet, it is first built from the rows extracted before ``first_build_at``, and the remaining
    rows form the batch. The mart is reconciled directly against the raw table. Age metrics are dropped from the
    result because each month's ages are relative to the run that last refreshed it.
    """
    raw_df = read_raw(spark, data_dir, "raw_deals")
    output = output or new_scratch_path(spark)
    mart = MonthlyMartTable(spark, output)
    deals_table = KeyedTable(spark, f"{output}/monthly_mart_deals", ["deal_id"])
    loaded_files = Table(spark, f"{output}/monthly_mart_files")
    files_df = materialize(list_landed_files(raw_df))
    if deals_table.exists():
        batch_df = (
            filter_to_new_files(raw_df, files_df, loaded_files.read())
            if loaded_files.exists()
            else raw_df
        )
    else:
        refresh_changed_months(
            mart,
            deals_table,
            raw_df.where(extracted_before(first_build_at)),
            first_build_at,
        )
        batch_df = raw_df.where(~extracted_before(first_build_at))
    refresh_changed_months(mart, deals_table, batch_df, run_at)

    stored_df = mart.read()
    mismatches = find_monthly_mismatches(
        enrich_deals(stage_deals(raw_df.select(MONTHLY_INPUTS)), to_utc_date(run_at)),
        stored_df,
    )
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))
    loaded_files.replace(files_df)
    return stored_df.drop("average_deal_age_days", "average_days_since_last_contact")
