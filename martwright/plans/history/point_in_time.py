"""Point-in-time snapshots of deals and their value."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT, utc_midnight
from martwright.functions.dates import to_utc_date, month_range, shift_months, utc_month
from martwright.functions.decimals import exact_subtract, zero
from martwright.operators.latest import latest_per_key
from martwright.operators.stacking import pad_keys
from martwright.plans.deals.enrichment import LOST, OPEN, WON
from martwright.plans.deals.staging import VERSION_ORDER
from martwright.plans.history.versions import (
    STATE_COLUMNS,
    get_timestamped_extracts,
    build_deal_timelines,
    history_order,
    with_state,
)
from martwright.sources.raw import read_raw

# The first month start after the sync began.
FIRST_MONTH = date(2024, 2, 1)
THIS_MONTH = shift_months(to_utc_date(RUN_AT), 0)
PAST_INSTANT = utc_midnight(2025, 10, 1)
QUARTER_START = utc_midnight(2026, 1, 1)
QUARTER_END = utc_midnight(2026, 4, 1)

MOVEMENTS = [
    "start",
    "new",
    "reopened",
    "increased",
    "decreased",
    "won",
    "lost",
    "closed_other",
    "end",
]


def _state_at(instant: datetime, *columns: str) -> Column:
    """Build an aggregate that selects a deal's latest version at or before ``instant``, or null if none exists."""
    return F.max_by(
        F.struct(*columns),
        F.when(F.col("valid_from") <= F.lit(instant), history_order()),
    )


def get_states_as_of(versions: DataFrame, instant: datetime) -> DataFrame:
    """Return each deal known at ``instant`` with its as-of state, latest status and value, and later version count."""
    deals = versions.groupBy("deal_id").agg(
        _state_at(instant, "valid_from", *STATE_COLUMNS).alias("past"),
        F.max_by("deal_status", "valid_from").alias("latest_status"),
        F.max_by("effective_amount", "valid_from").alias("latest_effective_amount"),
        F.count_if(F.col("valid_from") > F.lit(instant)).alias("later_versions"),
    )
    return deals.where("past is not null").select(
        "deal_id",
        "past.*",
        "latest_status",
        "latest_effective_amount",
        "later_versions",
    )


def get_month_start_states(
    extracts: DataFrame, first: date | None, last: date
) -> DataFrame:
    """Return deal states as of the month starts from ``first`` (unbounded if None) to ``last``.

    Each state is valid for the month starts from ``since`` to ``through`` inclusive, and ``before`` holds
    the previous state's status and close date. Extracts are deduplicated per deal and month before
    sorting, so each window partition has at most one row per month.
    """
    next_month_start = F.add_months(
        utc_month(F.expr("valid_from - interval 1 microsecond")), 1
    )
    in_range = extracts.withColumn(
        "since", F.greatest(next_month_start, F.lit(first))
    ).where(F.col("since") <= last)
    states = with_state(
        latest_per_key(in_range, ["deal_id", "since"], ["valid_from", *VERSION_ORDER])
    )
    deal_window = Window.partitionBy("deal_id").orderBy("since")
    return states.withColumns(
        {
            "through": F.coalesce(
                F.add_months(F.lead("since").over(deal_window), -1), F.lit(last)
            ),
            "before": F.lag(F.struct("deal_status", "close_date")).over(deal_window),
        }
    )


def won_month() -> Column:
    """Return the month in which a ``get_month_start_states`` row changed to won, or null if it did not."""
    changed_to_won = (F.col("deal_status") == WON) & ~F.col(
        "before.deal_status"
    ).eqNullSafe(WON)
    return F.when(changed_to_won, F.add_months("since", -1))


def build_open_value_trend(extracts: DataFrame, first: date, last: date) -> DataFrame:
    """Aggregate open deal count and value per sales pipeline at each month start."""
    metrics = ["open_deals", "open_value", "weighted_open_value"]
    period_totals = (
        get_month_start_states(extracts, first, last)
        .where(F.col("open_closed_status") == OPEN)
        .groupBy("pipeline_id", "since", "through")
        .agg(F.count("*"), F.sum("effective_amount"), F.sum("weighted_pipeline_amount"))
        .toDF("pipeline_id", "since", "through", *metrics)
    )
    by_month = period_totals.withColumn(
        "as_of_date", F.explode(month_range(F.col("since"), F.col("through")))
    )
    return by_month.groupBy("as_of_date", "pipeline_id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def build_value_waterfall(
    extracts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute the open value at ``start`` and ``end``, and break down the change by movement type."""
    states = with_state(extracts)
    deals = states.groupBy("deal_id").agg(
        _state_at(start, "deal_status", "effective_amount").alias("old"),
        _state_at(end, "deal_status", "effective_amount").alias("new"),
    )
    old_value, new_value = (
        F.when(
            F.col(f"{state}.deal_status") == OPEN, F.col(f"{state}.effective_amount")
        )
        for state in ("old", "new")
    )
    opened_as = F.when(F.isnull("old"), "new").otherwise("reopened")
    new_status = F.col("new.deal_status")
    closed_as = (
        F.when(new_status == WON, "won")
        .when(new_status == LOST, "lost")
        .otherwise("closed_other")
    )
    movement = (
        F.when(new_value > old_value, "increased")
        .when(new_value < old_value, "decreased")
        .when(old_value.isNull() & new_value.isNotNull(), opened_as)
        .when(old_value.isNotNull() & new_value.isNull(), closed_as)
    )
    totals = deals.groupBy(movement.alias("moved")).agg(
        F.count("*").alias("moved_deals"),
        F.count(old_value).alias("old_deals"),
        F.count(new_value).alias("new_deals"),
        F.coalesce(F.sum(old_value), zero()).alias("old_value"),
        F.coalesce(F.sum(new_value), zero()).alias("new_value"),
    )
    unpivoted = totals.withColumn(
        "moved_value", exact_subtract(F.col("new_value"), F.col("old_value"))
    ).selectExpr(
        """stack(3, 'start', old_deals, old_value, moved, moved_deals, moved_value, 'end', new_deals, new_value)
           as (movement, deals, amount)"""
    )
    return _sum_with_zero_fill(
        unpivoted.where("movement is not null"), "movement", F.lit(MOVEMENTS)
    )


def backtest_weighted_value(extracts: DataFrame, first: date, last: date) -> DataFrame:
    """Compare the weighted value due in each month, as of its start, with the value won by its end."""
    close_month = F.trunc("close_date", "month")
    is_due = (F.col("deal_status") == OPEN) & close_month.between(
        F.col("since"), F.col("through")
    )
    was_due = (F.col("before.deal_status") == OPEN) & (
        F.trunc("before.close_date", "month") == won_month()
    )
    is_won = won_month().isNotNull()
    # Open and won are mutually exclusive, so each state contributes to at most one month.
    deal_metrics = get_month_start_states(
        extracts, first, shift_months(last, 1)
    ).select(
        F.when(is_due, close_month).otherwise(won_month()).alias("forecast_month"),
        F.when(is_due, 1).alias("forecast_deals"),
        F.when(is_due, F.col("weighted_pipeline_amount")).alias("forecast_value"),
        F.when(is_won, 1).alias("won_deals"),
        F.when(is_won, F.col("effective_amount")).alias("won_value"),
        F.when(was_due, F.col("effective_amount")).alias("won_as_forecast_value"),
    )
    in_range = deal_metrics.where(F.col("forecast_month").between(first, last))
    monthly_totals = _sum_with_zero_fill(
        in_range, "forecast_month", month_range(F.lit(first), F.lit(last))
    )
    return monthly_totals.withColumn(
        "forecast_error", exact_subtract(F.col("forecast_value"), F.col("won_value"))
    )


def _sum_with_zero_fill(df: DataFrame, key: str, expected_keys: Column) -> DataFrame:
    """Sum the non-key columns by ``key``, adding a row of zeros for each of ``expected_keys`` missing from ``df``."""
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in df.columns if name != key)
    return pad_keys(df, key, expected_keys).groupBy(key).agg(*sums)


def deals_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = PAST_INSTANT
) -> DataFrame:
    """Return each deal's state at a past point in time, alongside its current status and value."""
    timelines = build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    return timelines.transform(
        lambda versions: get_states_as_of(versions, instant)
    ).rows()


def open_value_by_month(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_MONTH,
    last: date = THIS_MONTH,
) -> DataFrame:
    """Report the open and probability-weighted deal value as of the start of each month."""
    return build_open_value_trend(
        get_timestamped_extracts(read_raw(spark, data_dir, "raw_deals")), first, last
    )


def open_value_waterfall(
    spark: SparkSession,
    data_dir: str,
    start: datetime = QUARTER_START,
    end: datetime = QUARTER_END,
) -> DataFrame:
    """Break down a period's change in open value into new, reopened, resized, won, lost and other closed deals."""
    return build_value_waterfall(
        get_timestamped_extracts(read_raw(spark, data_dir, "raw_deals")), start, end
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_MONTH,
    before: date = THIS_MONTH,
) -> DataFrame:
    """Backtest the weighted value forecast against the value actually won in each past month."""
    extracts = get_timestamped_extracts(read_raw(spark, data_dir, "raw_deals"))
    return backtest_weighted_value(extracts, first, shift_months(before, -1))
