"""Shared definitions of all sales measures.

There are two kinds of measure. *Totals* are additive counts and sums, which can be added or subtracted
across groups of deals. *Averages* are ratios of two totals. Marts, subtotals, reports and the streaming
mart all select from these, and Spark prunes the ones that a query does not use.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.plans.deals.enrichment import (
    CLOSED,
    CLOSED_OTHER,
    LOST,
    OPEN,
    WON,
    enrich_deals,
)

_IS_OPEN = f"open_closed_status = '{OPEN}'"
_IS_CLOSED = f"open_closed_status = '{CLOSED}'"
_IS_WON = f"deal_status = '{WON}'"
_IS_LOST = f"deal_status = '{LOST}'"

# Filter condition for each count.
_COUNTS = {
    "deal_count": "true",
    "open_deal_count": _IS_OPEN,
    "closed_deal_count": _IS_CLOSED,
    "won_deal_count": _IS_WON,
    "lost_deal_count": _IS_LOST,
    "closed_other_deal_count": f"deal_status = '{CLOSED_OTHER}'",
    "deals_with_amount_count": "has_amount",
    "deals_with_company_count": "has_company",
    "deals_with_company_association_count": "has_company_association",
    "deals_with_close_date_count": "has_close_date",
    "valued_deal_count": "effective_amount != 0",
    "aged_deal_count": "deal_age_days is not null",
    "timed_deal_count": "created_to_close_days is not null",
    "contacted_deal_count": "days_since_last_contact is not null",
}
# Input column and filter condition for each sum.
_SUMS = {
    "total_effective_amount": ("effective_amount", "true"),
    "total_weighted_pipeline_amount": ("weighted_pipeline_amount", "true"),
    "open_pipeline_amount": ("effective_amount", _IS_OPEN),
    "weighted_open_pipeline_amount": ("weighted_pipeline_amount", _IS_OPEN),
    "won_amount": ("effective_amount", _IS_WON),
    "lost_amount": ("effective_amount", _IS_LOST),
    "total_age_days": ("deal_age_days", "true"),
    "total_days_to_close": ("created_to_close_days", "true"),
    "total_days_since_contact": ("days_since_last_contact", "true"),
}
# Numerator and denominator of each average and rate.
_RATIOS = {
    "average_deal_amount": ("total_effective_amount", "valued_deal_count"),
    "average_deal_age_days": ("total_age_days", "aged_deal_count"),
    "average_created_to_close_days": ("total_days_to_close", "timed_deal_count"),
    "average_days_since_last_contact": (
        "total_days_since_contact",
        "contacted_deal_count",
    ),
    "closed_won_rate": ("won_deal_count", "closed_deal_count"),
    "closed_lost_rate": ("lost_deal_count", "closed_deal_count"),
}

TOTAL_COLUMNS = [*_COUNTS, *_SUMS]

_EPOCH = date(1970, 1, 1)


def aggregate_deal_totals(deals_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group enriched deals by ``keys`` and compute all totals. Totals are never null."""
    return deals_df.groupBy(*keys).agg(
        *(
            F.expr(f"count_if({condition}) as {name}")
            for name, condition in _COUNTS.items()
        ),
        *(
            F.expr(f"coalesce(sum(if({condition}, {column}, null)), 0) as {name}")
            for name, (column, condition) in _SUMS.items()
        ),
    )


def aggregate_epoch_totals(staged_df: DataFrame, *keys: str) -> DataFrame:
    """Compute totals with ages as of the Unix epoch, so they can be stored and later shifted by ``rebase_ages``."""
    return aggregate_deal_totals(enrich_deals(staged_df, _EPOCH), *keys)


def rebase_ages(epoch_totals_df: DataFrame, as_of_date: Column) -> DataFrame:
    """Shift the age totals from ``aggregate_epoch_totals`` so they are relative to ``as_of_date``."""
    epoch_days = F.unix_date(as_of_date)
    return epoch_totals_df.withColumns(
        {
            "total_age_days": F.col("total_age_days")
            + F.col("aged_deal_count") * epoch_days,
            "total_days_since_contact": F.col("total_days_since_contact")
            + F.col("contacted_deal_count") * epoch_days,
        }
    )


def sum_total_columns() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [F.expr(f"sum({name}) as {name}") for name in TOTAL_COLUMNS]


def with_averages(totals_df: DataFrame) -> DataFrame:
    """Add the unrounded averages and rates. Each is null when its denominator is zero."""
    ratios = (
        f"try_divide(double({numerator}), {denominator}) as {name}"
        for name, (numerator, denominator) in _RATIOS.items()
    )
    return totals_df.selectExpr("*", *ratios)
