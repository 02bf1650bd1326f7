import random
from collections import Counter
from datetime import date
from functools import partial

import pytest

from martwright.functions.dates import shift_months
from martwright.plans.history.point_in_time import backtest_weighted_value
from martwright.plans.history.versions import get_timestamped_extracts
from martwright.plans.predictions.forecast import forecast_won_value, won_value_forecast
from martwright.sources.raw import read_raw
from martwright.workspace import run_concurrently
from tests.support.rows import (
    collect_by_key,
    make_deal_row,
    make_raw_df,
    collect_records,
    write_tables,
)

WON = {"is_closed": "true", "is_closed_won": "true"}


def make_steady_state_deals(months: int = 28) -> list[dict]:
    """Generate four deals per month: three worth 100 won a month later, and one worth 10 won immediately."""
    rows = []
    for month in (
        shift_months(date(2026, 5, 1), offset) for offset in range(-months, 0)
    ):
        opened_at, won_at = (
            str(month_start.replace(day=15))
            for month_start in (month, shift_months(month, 1))
        )
        rows.append(make_deal_row(f"{month}-spot", opened_at, amount="10", **WON))
        for deal_id in (f"{month}-{i}" for i in range(3)):
            rows += [
                make_deal_row(deal_id, opened_at, amount="100", close_at=won_at),
                make_deal_row(deal_id, won_at, amount="100", **WON),
            ]
    return rows


@pytest.mark.parametrize("months", [4, 28])
def test_steady_state_forecast_is_exact_despite_very_old_and_future_rows(
    spark, tmp_path, months
):
    out_of_range_rows = [
        make_deal_row("ancient", "2014-03-10", is_closed="true"),
        make_deal_row("future", "2026-05-02", amount="500", **WON),
    ]
    forecast = won_value_forecast(
        spark,
        write_tables(
            tmp_path, raw_deals=make_steady_state_deals(months) + out_of_range_rows
        ),
    )
    columns = [
        "lower_value",
        "forecast_value",
        "upper_value",
        "expected_value",
        "open_deal_value",
    ]
    assert collect_by_key(forecast, "forecast_month", *columns) == {
        date(2026, 5, 1): pytest.approx((310, 310, 310, 310, 300)),
        date(2026, 6, 1): pytest.approx((310, 310, 310, 310, 0)),
        date(2026, 7, 1): pytest.approx((310, 310, 310, 310, 0)),
    }


def test_forecast_total_and_interval_include_outlier_wins(spark, tmp_path):
    quarterly_dates = (
        str(shift_months(date(2024, 10, 1), 3 * quarter).replace(day=10))
        for quarter in range(7)
    )
    outliers = [make_deal_row(day, day, amount="1e6", **WON) for day in quarterly_dates]
    outliers.append(
        make_deal_row("open", "2026-04-15", amount="1e9", close_at="2026-05-15")
    )
    may, june, _ = collect_records(
        won_value_forecast(
            spark,
            write_tables(tmp_path, raw_deals=make_steady_state_deals() + outliers),
        )
    )
    assert may["forecast_value"] == pytest.approx(1e9, rel=0.01)
    assert 0.2 < june["outsized_chance"] < 0.3
    assert june["expected_value"] == pytest.approx(310 + 1e6 * june["outsized_chance"])
    assert (june["forecast_value"], june["upper_value"]) == pytest.approx(
        (310, 1e6 + 310)
    )


def test_oldest_win_contributes_to_expected_value(spark, tmp_path):
    rows = [
        *make_steady_state_deals(),
        make_deal_row("long_ago", "2024-05-10", amount="1e6", **WON),
    ]
    for forecast_row in collect_records(
        won_value_forecast(spark, write_tables(tmp_path, raw_deals=rows))
    ):
        assert (
            forecast_row["upper_value"] == pytest.approx(310)
            and forecast_row["expected_value"] > 5_000
        )


def test_prediction_interval_coverage_is_near_nominal_on_simulated_deals(spark):
    def simulate_deals(seed: int) -> tuple[list[dict], Counter]:
        rng = random.Random(seed)
        rows = []
        won_by_month = Counter()
        for i in range(60 * 36):
            open_month = shift_months(date(2023, 5, 1), i // 60)
            amount = round(rng.lognormvariate(8, 0.7))
            close_month = shift_months(open_month, rng.randint(1, 4))
            is_won = rng.random() < 0.4
            won_by_month[close_month] += amount * is_won
            rows.append(
                make_deal_row(
                    str(i), str(open_month.replace(day=9)), amount=str(amount)
                )
            )
            close_flags = {"is_closed": "true", "is_closed_won": str(is_won)}
            rows.append(
                make_deal_row(
                    str(i),
                    str(close_month.replace(day=9)),
                    amount=str(amount),
                    **close_flags,
                )
            )
        return rows, won_by_month

    forecast = forecast_won_value(
        get_timestamped_extracts(make_raw_df(spark, "raw_deals", simulate_deals(0)[0])),
        date(2026, 5, 1),
    )
    third_month = collect_records(forecast)[-1]
    # Open deals carry little signal three months ahead, so any steady-state month from another seed is a valid outcome.
    simulations = (simulate_deals(seed)[1] for seed in range(1, 11))
    outcomes = [
        won_by_month[shift_months(date(2023, 10, 1), offset)]
        for won_by_month in simulations
        for offset in range(30)
    ]
    assert (
        0.65
        < sum(
            third_month["lower_value"] <= value <= third_month["upper_value"]
            for value in outcomes
        )
        / 300
        < 0.92
    )


def test_forecast_is_zero_for_empty_input(spark, empty_data):
    assert collect_by_key(
        won_value_forecast(spark, empty_data), "months_ahead", "upper_value"
    ) == {1: 0, 2: 0, 3: 0}


def test_backtested_forecasts_are_close_to_actuals(spark, sample_data):
    extracts = get_timestamped_extracts(
        read_raw(spark, str(sample_data / "sf0.1"), "raw_deals")
    )
    origins = [date(2025, 5, 1), date(2025, 8, 1), date(2025, 11, 1), date(2026, 2, 1)]
    won_by_month = collect_by_key(
        backtest_weighted_value(extracts, origins[0], date(2026, 4, 1)),
        "forecast_month",
        "won_value",
    )
    forecasts = run_concurrently(
        spark, *(partial(forecast_won_value, extracts, origin) for origin in origins)
    )
    comparisons = [
        (row, float(won_by_month[row["forecast_month"]]))
        for forecast in forecasts
        for row in collect_records(forecast)
    ]

    assert len(comparisons) == 12
    assert (
        sum(
            row["forecast_value"] == pytest.approx(actual, rel=0.2)
            for row, actual in comparisons
        )
        >= 10
    )
    assert (
        sum(
            row["lower_value"] <= actual <= row["upper_value"]
            for row, actual in comparisons
        )
        >= 8
    )
    # An interval is wide only if the outlier probability exceeds its upper tail, and then it covers the actual outlier.
    assert all(
        (row["upper_value"] < 2 * row["lower_value"]) == (row["outsized_chance"] < 0.1)
        for row, _ in comparisons
    )
    row, max_actual = max(comparisons, key=lambda pair: pair[1])
    assert 100 * row["forecast_value"] < max_actual <= row["upper_value"]
