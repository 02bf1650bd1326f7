"""Deal staging: rename and cast the raw CRM string columns, and keep the latest extracted version of each deal."""

from collections.abc import Collection, Iterable
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.casts import safe_cast
from martwright.functions.dates import to_utc_date, utc_date
from martwright.functions.json import first_scalar
from martwright.operators.data_tests import not_null, unique
from martwright.operators.latest import latest_per_key
from martwright.sources.raw import DEAL_FIELDS, read_raw

# The version that sorts highest by these columns is current. The record id is the final tiebreaker.
VERSION_ORDER = [
    "airbyte_extracted_at",
    "updated_at",
    "hs_last_modified_at",
    "airbyte_raw_id",
]
VERSION_COLUMNS = ["deal_id", *VERSION_ORDER]
# Candidate timestamps for when a row changed, in order of preference.
CHANGE_TIME_COLUMNS = ["hs_last_modified_at", "updated_at", "airbyte_extracted_at"]
# Retained JSON strings. They account for most of the size of large rows, and no mart reads them.
JSON_COLUMNS = [
    "contact_ids_json",
    "company_ids_json",
    "line_items_json",
    "properties_json",
]

STAGED_DEAL_TESTS = [
    *not_null("deal_id", "pipeline_id", "deal_stage_id"),
    *unique("deal_id"),
]

# The staged columns that the queries return. The view and the stored tables have all 61.
REPORTED_COLUMNS = """
    airbyte_raw_id airbyte_extracted_at airbyte_generation_id deal_id
    contact_ids_json company_ids_json primary_company_id_from_array primary_company_id
    created_at updated_at hs_last_modified_at close_at close_date
    deal_name deal_type pipeline_id deal_stage_id deal_source company_name company_code
    hubspot_owner_id hubspot_team_id project_code project_name project_type
    amount amount_in_home_currency closed_amount closed_amount_in_home_currency
    forecast_amount projected_amount predicted_amount deal_stage_probability
    is_archived is_closed is_closed_won is_closed_lost is_stalled days_to_close days_to_close_raw
    num_notes num_contacted_notes num_associated_contacts
    notes_last_updated_at notes_last_contacted_at notes_next_activity_at
    analytics_source analytics_latest_source properties_json line_items_json
""".split()

_FIELDS_BY_STAGED_NAME = {field.staged: field for field in DEAL_FIELDS}
# Maps each derived column to its staged source column and the function that derives it.
_DERIVED_COLUMNS = {
    "primary_company_id_from_array": ("company_ids_json", first_scalar),
    "close_date": ("close_at", utc_date),
}


@cache
def from_raw(staged: str) -> Column:
    """Return the expression that computes a staged column from the raw table."""
    field = _FIELDS_BY_STAGED_NAME[staged]
    return safe_cast(F.col(field.raw), field.target_type)


def get_raw_columns(staged: Iterable[str]) -> list[str]:
    """Return the distinct raw source columns of the given staged columns."""
    source_columns = (
        _DERIVED_COLUMNS[name][0] if name in _DERIVED_COLUMNS else name
        for name in staged
    )
    return list(
        dict.fromkeys(_FIELDS_BY_STAGED_NAME[name].raw for name in source_columns)
    )


# Cached because building an expression takes many JVM calls.
@cache
def _staged_column(name: str) -> Column:
    if name in _DERIVED_COLUMNS:
        source, derive = _DERIVED_COLUMNS[name]
        return derive(F.col(source)).alias(name)
    return from_raw(name).alias(name)


def cast_deals(df: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Rename and cast the raw columns of ``df``. Unparseable values become null; string fields are unchanged.

    ``only`` restricts the cast to the given staged columns, leaving the rest for a later call. This lets
    jobs deduplicate versions on a few columns and cast the others only for the remaining rows.
    """
    columns = df.columns
    columns_to_cast = {
        field.raw: field.staged
        for field in DEAL_FIELDS
        if field.raw in columns and (only is None or field.staged in only)
    }
    if not columns_to_cast:
        return df
    derived_columns = [
        name
        for name, (source, _) in _DERIVED_COLUMNS.items()
        if source in columns_to_cast.values()
    ]
    typed = df.select("*", *map(_staged_column, columns_to_cast.values())).drop(
        *columns_to_cast
    )
    return (
        typed.select("*", *map(_staged_column, derived_columns))
        if derived_columns
        else typed
    )


def stage_deals(raw: DataFrame) -> DataFrame:
    """Return the current version of each deal. All rows with a null id are treated as one deal."""
    return cast_deals(
        latest_per_key(
            cast_deals(raw, only=VERSION_COLUMNS), ["deal_id"], VERSION_ORDER
        )
    )


def change_time() -> Column:
    """Return a typed row's change time: the first non-null value of ``CHANGE_TIME_COLUMNS``."""
    return F.coalesce(*CHANGE_TIME_COLUMNS)


def extracted_before(cutoff: datetime) -> Column:
    """Return whether a raw row was extracted before ``cutoff``. Unknown times yield false, never null."""
    # UTC offsets never exceed a day. Comparing the raw string lets predicate pushdown skip later Parquet row groups.
    pushdown_filter = (
        F.col("_airbyte_extracted_at")
        < to_utc_date(cutoff + timedelta(days=2)).isoformat()
    )
    return pushdown_filter & F.coalesce(
        from_raw("airbyte_extracted_at") < F.lit(cutoff), F.lit(False)
    )


def create_staged_deals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw deals in ``data_dir`` and register them as the temporary view ``stg_deals``."""
    staged = stage_deals(read_raw(spark, data_dir, "raw_deals"))
    staged.createOrReplaceTempView("stg_deals")
    return staged


def stg_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extracted version of every deal, with columns renamed and cast."""
    return create_staged_deals_view(spark, data_dir).selectExpr(REPORTED_COLUMNS)
