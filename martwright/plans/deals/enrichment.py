"""Enrich staged deals with business columns derived from their flags, amounts and dates."""

from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.functions.dates import to_utc_date, utc_date, utc_month
from martwright.functions.decimals import exact_multiply, zero
from martwright.functions.text import first_filled
from martwright.operators.data_tests import accepted_values, not_null, unique
from martwright.plans.deals.staging import JSON_COLUMNS, create_staged_deals_view

OPEN, CLOSED = "Open", "Closed"
WON = "Closed Won"
LOST = "Closed Lost"
CLOSED_OTHER = "Closed Other"

# The first true flag determines the deal status. If none is true, the deal is open.
STATUS_BY_FLAG = {
    "is_closed_won": WON,
    "is_closed_lost": LOST,
    "is_closed": CLOSED_OTHER,
}
# The effective amount is the first non-null value among these columns.
AMOUNT_FALLBACKS = [
    "amount",
    "amount_in_home_currency",
    "closed_amount",
    "closed_amount_in_home_currency",
]
# Amount buckets keyed by exclusive upper bound, followed by the buckets for larger and null amounts.
BUCKET_BY_UPPER_BOUND = {5_000: "Under 5k", 20_000: "5k - 20k", 50_000: "20k - 50k"}
TOP_BUCKET, NO_AMOUNT_BUCKET = "50k+", "No Amount"

STATUS_TESTS = [
    *accepted_values([OPEN, WON, LOST, CLOSED_OTHER], "deal_status"),
    *accepted_values([OPEN, CLOSED], "open_closed_status"),
]
ENRICHED_DEAL_TESTS = [
    *not_null("deal_id", "deal_status"),
    *unique("deal_id"),
    *STATUS_TESTS,
]

# Staged columns required for the status and value columns, and for the full enrichment, respectively.
VALUE_INPUTS = [*STATUS_BY_FLAG, *AMOUNT_FALLBACKS, "deal_stage_probability"]
ENRICHMENT_INPUTS = [
    *VALUE_INPUTS,
    "created_at",
    "updated_at",
    "close_at",
    "notes_last_contacted_at",
    "company_name",
    "primary_company_id",
    "primary_company_id_from_array",
]

# Internal sync metadata that business users do not need.
_METADATA_COLUMNS = "airbyte_raw_id airbyte_generation_id property_created_at hs_created_at hs_last_modified_at".split()

_OUTPUT_COLUMNS = """
    deal_id primary_company_id primary_company_id_from_array
    deal_name deal_type pipeline_id deal_stage_id deal_source company_name
    hubspot_owner_id hubspot_team_id project_type
    created_at updated_at close_at close_date created_date updated_date created_month close_month
    amount amount_in_home_currency closed_amount closed_amount_in_home_currency deal_stage_probability
    is_archived is_closed is_closed_won is_closed_lost is_stalled deal_status open_closed_status
    effective_amount weighted_pipeline_amount amount_bucket
    has_amount has_company has_company_association has_close_date
    days_to_close days_to_close_raw deal_age_days created_to_close_days
    num_notes num_contacted_notes num_associated_contacts notes_last_contacted_at days_since_last_contact
    analytics_source analytics_latest_source airbyte_extracted_at
""".split()


@cache
def _status_and_value_columns() -> dict[str, Column]:
    statuses = (F.when(F.col(flag), status) for flag, status in STATUS_BY_FLAG.items())
    return {
        # The two statuses use different flags, so a deal with conflicting flags can be both won and open.
        "deal_status": F.coalesce(*statuses, F.lit(OPEN)),
        "open_closed_status": F.when(F.col("is_closed"), CLOSED).otherwise(OPEN),
        "effective_amount": F.coalesce(*AMOUNT_FALLBACKS, zero()),
        # Like the amount bucket, the weighted amount uses only ``amount`` and ignores the fallbacks.
        "weighted_pipeline_amount": exact_multiply(
            F.coalesce("amount", zero()), F.coalesce("deal_stage_probability", zero())
        ),
    }


@cache
def _descriptive_columns() -> dict[str, Column]:
    amount = F.col("amount")
    buckets = (
        F.when(amount < upper_bound, bucket)
        for upper_bound, bucket in BUCKET_BY_UPPER_BOUND.items()
    )
    return {
        "created_date": utc_date("created_at"),
        "updated_date": utc_date("updated_at"),
        "created_month": utc_month("created_at"),
        "close_month": utc_month("close_at"),
        "created_to_close_days": F.datediff(
            utc_date("close_at"), utc_date("created_at")
        ),
        "amount_bucket": F.coalesce(
            *buckets, F.when(amount.isNull(), NO_AMOUNT_BUCKET).otherwise(TOP_BUCKET)
        ),
        "has_amount": amount.isNotNull(),
        "has_company": F.isnotnull("company_name"),
        "has_company_association": F.coalesce(
            "primary_company_id", "primary_company_id_from_array"
        ).isNotNull(),
        "has_close_date": F.isnotnull("close_at"),
    }


def with_status_and_value(deals_df: DataFrame) -> DataFrame:
    """Add both statuses and the effective and weighted amounts. Requires typed ``VALUE_INPUTS`` columns."""
    return deals_df.withColumns(_status_and_value_columns())


def enrich_deals(staged_df: DataFrame, as_of_date: date) -> DataFrame:
    """Add all business columns, with ages relative to ``as_of_date``. Requires only ``ENRICHMENT_INPUTS``."""
    ages = {
        "deal_age_days": F.datediff(F.lit(as_of_date), utc_date("created_at")),
        "days_since_last_contact": F.datediff(
            F.lit(as_of_date), utc_date("notes_last_contacted_at")
        ),
    }
    return staged_df.withColumns(
        {**_status_and_value_columns(), **_descriptive_columns(), **ages}
    ).drop(*_METADATA_COLUMNS, *JSON_COLUMNS)


def resolve_company_id() -> Column:
    """Return the deal's primary company ID, falling back to the first ID in its company array."""
    return first_filled(
        F.col("primary_company_id"), F.col("primary_company_id_from_array")
    )


def create_enriched_deals_view(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Enrich the staged deals from ``data_dir`` and register them as the temp view ``enriched_deals``."""
    deals_df = enrich_deals(
        create_staged_deals_view(spark, data_dir), to_utc_date(run_at)
    )
    deals_df.createOrReplaceTempView("enriched_deals")
    return deals_df


def enriched_deals(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return every staged deal with its status, effective and weighted amounts, amount bucket, months and ages."""
    return create_enriched_deals_view(spark, data_dir, run_at).selectExpr(
        _OUTPUT_COLUMNS
    )
