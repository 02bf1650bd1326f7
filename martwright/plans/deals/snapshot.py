"""The deal snapshot: an SCD Type 2 history maintained across full syncs of the CRM.

Every full sync starts a new sync generation. A deal that was deleted in the CRM has no rows in later
generations, which lets a snapshot run detect the hard delete and close the deal's current version.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT, utc_midnight
from martwright.operators.data_tests import not_null, run_tests, unique
from martwright.operators.latest import latest_per_key
from martwright.operators.snapshot import Snapshot
from martwright.operators.stacking import union_with_label
from martwright.plans.deals.staging import (
    VERSION_COLUMNS,
    VERSION_ORDER,
    change_time,
    from_raw,
    cast_deals,
)
from martwright.sources.raw import read_raw
from martwright.workspace import materialize, new_scratch_path

# End time of each sync generation, starting with generation 1. The last one is still in progress.
GENERATION_CUTOFFS = (utc_midnight(2025, 7, 1), utc_midnight(2026, 1, 1), RUN_AT)

TRACKED_COLUMNS = """
    deal_id hs_object_id primary_company_id primary_company_id_from_array company_name company_code
    deal_name deal_type pipeline_id deal_stage_id deal_source hubspot_owner_id hubspot_team_id
    project_code project_name project_type spoc t_client
    amount amount_in_home_currency closed_amount closed_amount_in_home_currency
    forecast_amount projected_amount predicted_amount deal_stage_probability
    is_archived is_closed is_closed_won is_closed_lost is_stalled
    created_at updated_at hs_last_modified_at close_at close_date days_to_close days_to_close_raw
    num_notes num_contacted_notes num_associated_contacts
    notes_last_updated_at notes_last_contacted_at notes_next_activity_at
    analytics_source analytics_latest_source
""".split()

SNAPSHOT_TESTS = [*not_null("deal_id", "valid_from", "scd_id"), *unique("scd_id")]


def open_snapshot(spark: SparkSession, output: str) -> Snapshot:
    """Return the deal snapshot under ``output``. Its table is created on the first run."""
    return Snapshot(
        spark,
        f"{output}/deal_snapshot",
        key="deal_id",
        updated_at="snapshot_updated_at",
    )


def build_snapshot_source(
    staged_df: DataFrame,
    run_at: datetime | Column,
    columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build the source rows for a snapshot run. Deals without a change timestamp fall back to ``run_at``."""
    source_df = staged_df.withColumn(
        "snapshot_updated_at", F.coalesce(change_time(), F.lit(run_at))
    )
    return source_df.where("deal_id is not null").selectExpr(
        *columns, "snapshot_updated_at"
    )


def build_generation_runs(
    raw_df: DataFrame,
    run_times: Sequence[datetime],
    columns: Sequence[str] = TRACKED_COLUMNS,
    skip: int = 0,
) -> list[tuple[DataFrame, datetime]]:
    """Return a (source, run time) pair for each sync generation, omitting the first ``skip`` runs.

    Rows with an unknown generation are assigned to the last run. All runs are staged in one pass over the raw rows.
    """
    last_run = len(run_times)
    if skip == last_run:
        return []
    if skip:
        # Filter on the uncast string so that predicate pushdown can skip the Parquet row groups of earlier generations.
        raw_generation = F.col("_airbyte_generation_id")
        raw_df = raw_df.where(
            raw_generation.isNull()
            | ~raw_generation.isin([str(run_no) for run_no in range(1, skip + 1)])
        )
    generation = F.coalesce(from_raw("airbyte_generation_id"), F.lit(last_run))
    numbered_df = raw_df.withColumn(
        "run_no", F.least(F.greatest(generation, F.lit(1)), F.lit(last_run)).cast("int")
    )
    versions_df = cast_deals(numbered_df, only=VERSION_COLUMNS)
    staged_df = cast_deals(
        latest_per_key(versions_df, ["run_no", "deal_id"], VERSION_ORDER)
    )
    run_time = F.element_at(F.lit(list(run_times)), F.col("run_no"))
    sources_df = materialize(
        build_snapshot_source(staged_df, run_time, ["run_no", *columns]),
        partition_by="run_no",
    )
    return [
        (sources_df.where(F.col("run_no") == run_no).drop("run_no"), run_at)
        for run_no, run_at in enumerate(run_times[skip:], start=skip + 1)
    ]


def build_validity_periods(
    raw_df: DataFrame, run_times: Sequence[datetime] = GENERATION_CUTOFFS
) -> list[DataFrame]:
    """Return the snapshot after each run, omitting the tracked columns as they do not affect validity periods."""
    snapshot = open_snapshot(raw_df.sparkSession, new_scratch_path(raw_df.sparkSession))
    states = []
    for source_df, run_at in build_generation_runs(raw_df, run_times, ["deal_id"]):
        snapshot.take(source_df, run_at)
        states.append(snapshot.read())
    return states


def profile_snapshot(history_df: DataFrame) -> DataFrame:
    """Return a single row of snapshot row and deal counts. Deals without a current version count as deleted."""
    counts_df = history_df.groupBy("deal_id").agg(
        F.count("*").alias("versions"), F.count("valid_to").alias("closed")
    )
    return counts_df.selectExpr(
        "coalesce(sum(versions), 0) as total_snapshot_rows",
        "count(deal_id) as distinct_deals",
        "coalesce(sum(versions - closed), 0) as current_rows",
        "coalesce(sum(closed), 0) as historical_rows",
        "count_if(closed = versions) as deleted_deals",
    )


def deal_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime] = GENERATION_CUTOFFS,
) -> DataFrame:
    """Run the snapshot once per sync generation, then validate and return the stored history.

    Runs already applied to the snapshot in ``output`` are skipped.
    """
    snapshot = open_snapshot(spark, output or new_scratch_path(spark))
    completed_runs = sum(map(snapshot.has_passed, run_times))
    for source_df, run_at in build_generation_runs(
        read_raw(spark, data_dir, "raw_deals"), run_times, skip=completed_runs
    ):
        snapshot.take(source_df, run_at)
    history_df = snapshot.read()
    failures = run_tests(history_df, SNAPSHOT_TESTS).failures
    if failures:
        raise RuntimeError(f"The deal snapshot fails its tests: {failures}")
    return history_df


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = GENERATION_CUTOFFS,
) -> DataFrame:
    """Report whether each deal is new, changed, unchanged, deleted or restored in each snapshot run."""
    snapshot = open_snapshot(spark, new_scratch_path(spark))
    runs = build_generation_runs(
        read_raw(spark, data_dir, "raw_deals"), run_times, ["deal_id"]
    )
    changes_by_run = {}
    for run_no, (source_df, run_at) in enumerate(runs, start=1):
        changes_by_run[run_no] = snapshot.pending_changes(source_df)
        if run_no < len(run_times):
            snapshot.take(source_df, run_at)
    return union_with_label("run_no", changes_by_run)


def snapshot_profile(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = GENERATION_CUTOFFS,
) -> DataFrame:
    """Count the snapshot's current rows, historical rows and distinct deals after each run."""
    states = build_validity_periods(read_raw(spark, data_dir, "raw_deals"), run_times)
    return union_with_label(
        "run_no",
        {
            run_no: profile_snapshot(state_df)
            for run_no, state_df in enumerate(states, start=1)
        },
    )
