from datetime import date

from martwright.functions.dates import (
    months_apart,
    shift_months,
    utc_date,
    utc_month,
    whole_seconds,
)
from tests.support.rows import parse_utc, evaluate_column_function


def test_date_and_month_truncation_use_utc(spark):
    timestamps = [
        parse_utc("2026-03-01"),
        parse_utc("2026-02-28T23:59:59.999999"),
        parse_utc("1969-12-31T23:59:59.5"),
        None,
    ]
    expected_dates = [date(2026, 3, 1), date(2026, 2, 28), date(1969, 12, 31), None]
    assert (
        evaluate_column_function(spark, utc_date, timestamps, "timestamp")
        == expected_dates
    )
    assert evaluate_column_function(spark, utc_month, timestamps, "timestamp") == [
        day and day.replace(day=1) for day in expected_dates
    ]


def test_whole_seconds_truncates_toward_zero(spark):
    start = parse_utc("2026-01-01")
    end = parse_utc("2026-01-01T00:00:01.9")
    assert evaluate_column_function(
        spark, whole_seconds, [(start, end), (end, start)], "timestamp", "timestamp"
    ) == [1, -1]


def test_month_arithmetic_uses_calendar_months(spark):
    pairs = [
        (date(2025, 12, 31), date(2026, 1, 1)),
        (date(2026, 3, 1), date(2025, 3, 31)),
    ]
    assert evaluate_column_function(spark, months_apart, pairs, "date", "date") == [
        1,
        -12,
    ]
    assert shift_months(date(2026, 1, 31), -2) == date(2025, 11, 1)
