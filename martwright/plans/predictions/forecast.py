"""Forecast won deal value for the coming months.

A month's wins come from currently open deals and from deals that have not been opened yet. Each historical month
start provides a training sample for both components, with recent months weighted more heavily:

- Open deals are bucketed into classes by stage probability, planned close month and time since the last update.
  A class's win probability at a horizon of one, two or three months is its historical win rate at that horizon.
  Amounts change before deals are won, so the expected value is scaled by one adjustment factor per horizon.
- New deals are forecast as the historical mean won value of such deals at the same horizon.

A single outlier win can exceed years of regular business. Outliers are modelled separately, with their own
probability and size, and the monthly total is a mixture of months with and without an outlier win.
"""

from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.functions.dates import (
    to_utc_date,
    months_apart,
    shift_months,
    utc_month,
)
from martwright.functions.decimals import ratio, sum_if
from martwright.operators.stacking import literal_rows, pad_keys
from martwright.plans.deals.enrichment import OPEN
from martwright.plans.history.point_in_time import get_month_start_states, won_month
from martwright.plans.history.versions import get_timestamped_extracts
from martwright.plans.predictions.mixture import LogNormal, mixture_quantile
from martwright.sources.raw import read_raw
from martwright.workspace import materialize

# An amount is an outlier if its magnitude exceeds this multiple of the 95th percentile of positive amounts.
OUTLIER_FACTOR = 50
# Pseudo-count used to smooth each class's win rate towards the overall win rate.
PRIOR_DEALS = 20
# Half-life of the exponential decay applied to historical months.
HALF_LIFE_MONTHS = 6
# Longer gaps without any deal update are treated as missing data rather than months with zero wins.
MAX_GAP_MONTHS = 12

_CLASS_COLUMNS = ["probability_class", "due_class", "idle_class"]
_RESULT_SCHEMA = """
    forecast_month date, months_ahead int, forecast_value double, lower_value double, upper_value double,
    expected_value double, open_deal_value double, new_deal_value double, outsized_value double, outsized_chance double
"""


def _get_deal_states(extracts: DataFrame, origin: date) -> DataFrame:
    """Return month-start states up to ``origin``, each with the deal's earliest ``win`` in that or a later state."""
    amount = F.col("effective_amount").cast("double")
    win = F.when(
        won_month().isNotNull(),
        F.struct(won_month().alias("month"), amount.alias("value")),
    )
    lookahead_window = Window.partitionBy("deal_id").orderBy(F.desc("since"))
    return get_month_start_states(extracts, None, origin).select(
        "since",
        "through",
        (F.col("deal_status") == OPEN).alias("is_open"),
        win.isNotNull().alias("is_win"),
        F.min(win).over(lookahead_window).alias("win"),
        amount.alias("amount"),
        F.width_bucket("deal_stage_probability", F.lit(0), F.lit(1), 5).alias(
            "probability_class"
        ),
        F.trunc("close_date", "month").alias("due_month"),
        utc_month("valid_from").alias("changed_month"),
    )


def _observed_month_starts(states: DataFrame, origin: date) -> Column:
    """Return an array of the month starts that follow an observed month. Its size is bounded by the date range."""
    changes = {
        offset
        for (offset,) in states.select(months_apart(F.lit(origin), "since"))
        .distinct()
        .collect()
    }
    offsets = set(changes)
    for earlier, later in pairwise(sorted({*changes, 0})):
        if later - earlier <= MAX_GAP_MONTHS or later not in changes:
            offsets.update(range(earlier, later + 1))
    offset_array = F.expr(f"array({', '.join(map(str, sorted(offsets)))})").cast(
        "array<int>"
    )
    return F.transform(offset_array, lambda offset: F.add_months(F.lit(origin), offset))


def _flag_outliers(states: DataFrame) -> DataFrame:
    """Add an ``is_outsized`` outlier flag to each state and to its ``win`` struct."""
    p95 = states.where("amount > 0").approxQuantile("amount", [0.95], 0.005)
    threshold = OUTLIER_FACTOR * p95[0] if p95 else float("inf")
    win = F.col("win").withField("is_outsized", F.abs("win.value") > threshold)
    return states.withColumns({"is_outsized": F.abs("amount") > threshold, "win": win})


def _explode_horizons(months: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(months)))


def _recency_weight(origin: date) -> Column:
    """Return the exponential decay weight for ``forecast_month``, or zero if it has not ended by ``origin``."""
    age = months_apart("forecast_month", F.lit(origin)) - 1
    return F.when(age >= 0, F.pow(0.5, age / HALF_LIFE_MONTHS)).otherwise(0.0)


def _weighted_mean(value: Column, weight: Column) -> Column:
    return ratio(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def _estimate_variance(col_name: str) -> Column:
    """Estimate a column's variance for each month, using the month-over-month difference to remove the trend."""
    previous = F.lag(col_name).over(
        Window.partitionBy("months_ahead").orderBy("forecast_month")
    )
    return (F.col(col_name) - previous) ** 2 / 2


def _aggregate_trials(states: DataFrame, starts: Column, months: int) -> DataFrame:
    """Aggregate open deals and their wins in the forecast month by month start, class and horizon.

    If a deal was an outlier only while open or only when won, its won value is attributed to new deals.
    """
    is_won = F.col("win.month") == F.col("forecast_month")
    amount = F.col("amount")
    is_outlier = F.col("is_outsized")
    is_open_deal_win = is_won & (is_outlier == F.col("win.is_outsized"))
    is_regular_win = is_open_deal_win & ~is_outlier
    is_outlier_win = is_open_deal_win & is_outlier
    return (
        states.where("is_open")
        .withColumn(
            "start",
            F.explode(
                F.filter(
                    starts,
                    lambda start: start.between(F.col("since"), F.col("through")),
                )
            ),
        )
        .withColumn(
            "due_class",
            F.width_bucket(
                months_apart("start", "due_month"), F.lit(0), F.lit(months), months
            ),
        )
        .withColumn(
            "idle_class", F.least(months_apart("changed_month", "start"), F.lit(3))
        )
        .withColumn("months_ahead", _explode_horizons(months))
        .withColumn("forecast_month", F.add_months("start", F.col("months_ahead") - 1))
        .groupBy("forecast_month", "months_ahead", "start", *_CLASS_COLUMNS)
        .agg(
            F.count("*").alias("deals"),
            F.count_if(is_won).alias("wins"),
            sum_if(~is_outlier, amount).alias("value"),
            sum_if(~is_outlier, amount**2).alias("squared_value"),
            sum_if(is_regular_win, F.col("win.value")).alias("won_value"),
            F.count_if(is_outlier).alias("outsized_deals"),
            sum_if(is_outlier, amount).alias("outsized_amount"),
            F.count_if(is_outlier_win).alias("outsized_wins"),
            sum_if(is_outlier_win, F.col("win.value")).alias("outsized_won_value"),
        )
    )


def _forecast_open_deals(trials: DataFrame, origin: date) -> DataFrame:
    """Forecast the won value per horizon for deals that are open at ``origin``."""
    historical_cols = (
        "deals",
        "wins",
        "value",
        "won_value",
        "outsized_deals",
        "outsized_wins",
    )
    current_cols = ("value", "squared_value", "outsized_deals", "outsized_amount")
    classes = trials.groupBy("months_ahead", *_CLASS_COLUMNS).agg(
        *(
            F.sum(F.col(name) * _recency_weight(origin)).alias(f"past_{name}")
            for name in historical_cols
        ),
        *(
            sum_if(F.col("start") == origin, F.col(name)).alias(name)
            for name in current_cols
        ),
    )

    def total(value: Column | str) -> Column:
        # The number of classes is fixed, so window partitions stay small regardless of deal count.
        return F.sum(value).over(Window.partitionBy("months_ahead"))

    base_rate = F.zeroifnull(ratio(total("past_wins"), total("past_deals")))
    win_prob = (F.col("past_wins") + PRIOR_DEALS * base_rate) / (
        F.col("past_deals") + PRIOR_DEALS
    )
    amount_factor = F.coalesce(
        ratio(total("past_won_value"), total(F.expr("past_value * chance"))), F.lit(1.0)
    )
    # Many outlier amounts are data entry errors, so outlier wins are rarer than the class win rate implies.
    outlier_factor = (total("past_outsized_wins") + 1) / (
        total(F.expr("past_outsized_deals * chance")) + 1
    )
    class_rates = classes.withColumn(
        "chance", F.least(win_prob, F.lit(1.0))
    ).withColumns(
        {
            "resizing": amount_factor,
            "outsized_chance": F.least(F.col("chance") * outlier_factor, F.lit(1.0)),
        }
    )
    return class_rates.groupBy("months_ahead").agg(
        F.expr("sum(value * chance * resizing) as open_deal_value"),
        F.expr("sum(squared_value * chance * (1 - chance)) as luck_variance"),
        F.expr("sum(outsized_amount * outsized_chance) as open_outsized_value"),
        (1 - F.product(F.expr("pow(1 - outsized_chance, outsized_deals)"))).alias(
            "open_outsized_chance"
        ),
    )


def _forecast_new_deals(
    states: DataFrame, trials: DataFrame, starts: Column, origin: date, months: int
) -> DataFrame:
    """Forecast the won value per horizon from past wins of deals that were not open at the start of the horizon.

    If the history is too short for a horizon, fall back to all wins in all observed months.
    """
    wins = states.where("is_win").selectExpr(
        "win.month as forecast_month",
        "if(win.is_outsized, 0, win.value) as won_value",
        "if(win.is_outsized, win.value, 0) as outsized_won_value",
        "bigint(win.is_outsized) as outsized_wins",
    )
    metrics = wins.columns[1:]
    observed_months = F.transform(starts, lambda start: F.add_months(start, -1))
    all_wins = pad_keys(wins, "forecast_month", observed_months).withColumn(
        "months_ahead", _explode_horizons(months)
    )
    deductions = trials.select(
        "forecast_month",
        "months_ahead",
        *((-F.col(name)).alias(name) for name in metrics),
    )
    by_month = (
        all_wins.unionByName(deductions.where(F.col("forecast_month") < origin))
        .groupBy("forecast_month", "months_ahead")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )
    is_trial = F.array_contains(
        starts, F.add_months("forecast_month", 1 - F.col("months_ahead"))
    )
    include = is_trial | ~F.max(is_trial).over(Window.partitionBy("months_ahead"))
    sample = (
        by_month.withColumn("counts", include)
        .where("counts")
        .withColumn("noise", _estimate_variance("won_value"))
    )
    # Outlier wins are too rare to estimate from recent months, so their statistics are not recency-weighted.
    return sample.groupBy("months_ahead").agg(
        _weighted_mean(F.col("won_value"), _recency_weight(origin)).alias(
            "new_deal_value"
        ),
        _weighted_mean(F.col("noise"), _recency_weight(origin)).alias(
            "new_deal_variance"
        ),
        F.expr("avg(outsized_won_value) as new_outsized_value"),
        F.expr("avg(int(outsized_wins > 0)) as new_outsized_chance"),
        F.expr(
            "var_pop(outsized_won_value) filter (where outsized_wins > 0) as outsized_variance"
        ),
    )


def _estimate_yield_volatility(trials: DataFrame, origin: date) -> DataFrame:
    """Estimate the coefficient of variation (CV) of monthly yield (won value / open value) per horizon."""
    by_month = trials.where(F.col("forecast_month") < origin).groupBy(
        "forecast_month", "months_ahead"
    )
    yields = by_month.agg(
        ratio(F.sum("won_value"), F.sum("value")).alias("payoff"),
        F.sum("deals").alias("deals"),
    )
    weight = _recency_weight(origin) * F.col("deals")
    yield_cv = ratio(
        F.sqrt(_weighted_mean(F.col("noise"), weight)),
        _weighted_mean(F.col("payoff"), weight),
    )
    return (
        yields.withColumn("noise", _estimate_variance("payoff"))
        .groupBy("months_ahead")
        .agg(yield_cv.alias("swing"))
    )


def _summarize_forecast(horizon: Row, coverage: float) -> tuple[float, ...]:
    """Return the monthly total's median, interval bounds, mean, mean components and outlier win probability.

    Deal-level noise averages out as the deal count grows, but month-level volatility does not. The open-deal
    variance is therefore floored at the variance implied by historical yield volatility.
    """
    base_mean = horizon.open_deal_value + horizon.new_deal_value
    variance = (
        max(horizon.luck_variance, (horizon.swing * horizon.open_deal_value) ** 2)
        + horizon.new_deal_variance
    )
    outlier_mean = horizon.open_outsized_value + horizon.new_outsized_value
    p_outlier = 1 - (1 - horizon.open_outsized_chance) * (
        1 - horizon.new_outsized_chance
    )
    components = [(1 - p_outlier, LogNormal(base_mean, variance))]
    if p_outlier:
        components.append(
            (
                p_outlier,
                LogNormal(
                    base_mean + outlier_mean / p_outlier,
                    variance + horizon.outsized_variance,
                ),
            )
        )
    quantiles = (
        mixture_quantile(components, q)
        for q in (0.5, (1 - coverage) / 2, (1 + coverage) / 2)
    )
    return (
        *quantiles,
        base_mean + outlier_mean,
        horizon.open_deal_value,
        horizon.new_deal_value,
        outlier_mean,
        p_outlier,
    )


def forecast_won_value(
    extracts: DataFrame, origin: date, months: int = 3, coverage: float = 0.8
) -> DataFrame:
    """Return one forecast row per month from the month start ``origin``, using the deal history as of that instant.

    ``forecast_value`` is the median of the month's total won value. ``lower_value`` and ``upper_value`` bound the
    prediction interval at the given ``coverage``. ``expected_value`` is the mean and equals the sum of the next
    three columns. It is far above the median when an outlier win is possible but unlikely (see ``outsized_chance``).
    """
    states = _flag_outliers(materialize(_get_deal_states(extracts, origin)))
    starts = _observed_month_starts(states, origin)
    trials = materialize(_aggregate_trials(states, starts, months))
    components = (
        pad_keys(
            _forecast_open_deals(trials, origin),
            "months_ahead",
            F.sequence(F.lit(1), F.lit(months)),
        )
        .unionByName(
            _forecast_new_deals(states, trials, starts, origin, months),
            allowMissingColumns=True,
        )
        .unionByName(
            _estimate_yield_volatility(trials, origin), allowMissingColumns=True
        )
    )
    metrics = [name for name in components.columns if name != "months_ahead"]
    horizons = components.groupBy("months_ahead").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )
    forecasts = [
        (
            shift_months(origin, horizon.months_ahead - 1),
            horizon.months_ahead,
            *_summarize_forecast(horizon, coverage),
        )
        for horizon in sorted(horizons.collect())
    ]
    return literal_rows(extracts.sparkSession, forecasts, _RESULT_SCHEMA)


def won_value_forecast(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Forecast won value for the run month and the next two months, with 80% prediction intervals."""
    extracts = get_timestamped_extracts(read_raw(spark, data_dir, "raw_deals"))
    return forecast_won_value(extracts, shift_months(to_utc_date(run_at), 0))
