"""Deal version history and field-level changes between consecutive versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.decimals import plain_text, sum_if
from martwright.operators.latest import latest_per_key
from martwright.operators.windows import Lead, Lag, Rank, SkewAwareWindows
from martwright.plans.deals.enrichment import OPEN, with_status_and_value
from martwright.plans.deals.staging import (
    VERSION_COLUMNS,
    VERSION_ORDER,
    change_time,
    cast_deals,
)
from martwright.sources.raw import read_raw

# The deal attributes recorded for each version in the history.
STATE_COLUMNS = """
    pipeline_id deal_stage_id deal_status open_closed_status amount effective_amount weighted_pipeline_amount
    close_date hubspot_owner_id hubspot_team_id
""".split()

TRACKED_FIELDS = "deal_stage_id deal_status amount close_date hubspot_owner_id hubspot_team_id pipeline_id".split()


def get_timestamped_extracts(raw: DataFrame) -> DataFrame:
    """Cast the ``VERSION_COLUMNS`` of the raw rows and add their change time as ``valid_from``.

    Rows without a deal id or a change time cannot be placed in a history and are dropped.
    """
    extracts = cast_deals(raw, only=VERSION_COLUMNS).withColumn(
        "valid_from", change_time()
    )
    return extracts.where("deal_id is not null and valid_from is not null")


def with_state(extracts: DataFrame) -> DataFrame:
    """Cast the remaining columns of ``get_timestamped_extracts`` rows and add their status and value."""
    return with_status_and_value(cast_deals(extracts))


def deal_versions(raw: DataFrame) -> DataFrame:
    """Deduplicate extracts by deal and change time, using the same ordering as staging, and add their state."""
    return with_state(
        latest_per_key(
            get_timestamped_extracts(raw), ["deal_id", "valid_from"], VERSION_ORDER
        )
    )


def group_extracts_by_deal(raw: DataFrame) -> SkewAwareWindows:
    """Partition the raw rows by deal, casting only the ``VERSION_COLUMNS``."""
    return SkewAwareWindows.of(
        cast_deals(raw.where("id is not null"), only=VERSION_COLUMNS), ["deal_id"]
    )


def build_deal_timelines(raw: DataFrame) -> SkewAwareWindows:
    """Return each deal's ``deal_versions``, ready for windows over ``valid_from`` and for grouping by deal."""
    return group_extracts_by_deal(raw).transform(deal_versions)


def history_order() -> Column:
    """Return a sort key that orders a deal's extracts by change time, breaking ties by ``VERSION_ORDER``.

    The maximum extract in a period is therefore its latest version, and no shuffle is needed to find it.
    """
    return F.struct("valid_from", *VERSION_ORDER)


def build_history_periods(timelines: SkewAwareWindows) -> DataFrame:
    """Build SCD Type 2 rows: number each deal's versions and set ``valid_to`` to the next ``valid_from``."""
    detail_columns = ["airbyte_raw_id", *STATE_COLUMNS]
    return (
        timelines.select("valid_from", *detail_columns)
        .with_windows(["valid_from"], valid_to=Lead("valid_from"), version_no=Rank())
        .select("valid_from", "valid_to", "version_no", *detail_columns)
        .rows()
    )


def detect_field_changes(timelines: SkewAwareWindows) -> DataFrame:
    """Return one row per tracked field change between consecutive versions, with old and new values as strings."""
    # Each typed value has one canonical string form, so comparing strings is equivalent to comparing values.
    field_values = F.array(*(plain_text(F.col(field)) for field in TRACKED_FIELDS))
    return (
        timelines.select("valid_from", field_values.alias("values"))
        .with_windows(["valid_from"], old_values=Lag("values"))
        .rows()
        .where("old_values != values")
        .select(
            "deal_id",
            "valid_from",
            F.inline(F.arrays_zip(F.lit(TRACKED_FIELDS), "old_values", "values")),
        )
        .toDF("deal_id", "changed_at", "field_name", "old_value", "new_value")
        .where("old_value is distinct from new_value")
    )


def find_slipped_deals(timelines: SkewAwareWindows) -> DataFrame:
    """Return the deals whose planned close date was pushed back at least once while they were open."""
    planned_close_date = F.when(
        F.col("deal_status") == OPEN, F.col("close_date")
    ).alias("planned")
    # Versions without a planned close date sort first. They are only used to find the latest status.
    plans = timelines.select(
        "valid_from", "deal_status", planned_close_date
    ).with_windows(
        [F.isnotnull("planned"), "valid_from"], planned_before=Lag("planned")
    )
    return plans.transform(_aggregate_slippage).rows().where("pushes > 0")


def _aggregate_slippage(plans: DataFrame) -> DataFrame:
    slip_days = F.datediff("planned", "planned_before")
    planned_at = F.when(F.isnotnull("planned"), F.col("valid_from"))
    first_close_date = F.min_by("planned", planned_at)
    last_close_date = F.max_by("planned", planned_at)
    return plans.groupBy("deal_id").agg(
        F.count_if(slip_days > 0).alias("pushes"),
        F.count_if(slip_days < 0).alias("pulls"),
        sum_if(slip_days > 0, slip_days).alias("pushed_days"),
        first_close_date.alias("first_close_date"),
        last_close_date.alias("last_close_date"),
        F.datediff(last_close_date, first_close_date).alias("net_slip_days"),
        F.max_by("deal_status", "valid_from").alias("latest_status"),
    )


def deal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every deal's versions with their validity periods. Late-arriving rows are ordered by change time."""
    return build_history_periods(
        build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    )


def deal_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a deal's stage, status, amount, close date, owner, team or sales pipeline."""
    return detect_field_changes(
        build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    )


def close_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the deals whose planned close date was pushed back, and by how much."""
    return find_slipped_deals(
        build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    )
