from datetime import timedelta

import pytest

from martwright.operators.freshness import FreshnessThresholds, check_freshness
from tests.support.rows import parse_utc, make_df, collect_sorted_tuples

LOADED_AT = parse_utc("2026-03-01")
WEEK = timedelta(days=7)
MONTH = timedelta(days=30)
MOMENT = timedelta(microseconds=1)


def test_status_changes_only_when_age_exceeds_threshold(spark):
    loads = make_df(
        spark, [(LOADED_AT,), (LOADED_AT - MONTH,), (None,)], "loaded_at timestamp"
    )
    ages = [-WEEK, WEEK, WEEK + MOMENT, MONTH, MONTH + MOMENT]
    checks = check_freshness(
        loads,
        "loaded_at",
        FreshnessThresholds(WEEK, MONTH),
        [LOADED_AT + age for age in ages],
    )
    statuses = ["pass", "pass", "warn", "warn", "error"]
    assert collect_sorted_tuples(checks, "age_seconds", "status") == list(
        zip(map(timedelta.total_seconds, ages), statuses)
    )


@pytest.mark.parametrize(("error_after", "status"), [(MONTH, "error"), (None, "warn")])
def test_empty_source_reports_most_severe_configured_status(spark, error_after, status):
    loads = make_df(spark, [], "loaded_at timestamp")
    checks = check_freshness(
        loads, "loaded_at", FreshnessThresholds(WEEK, error_after), [LOADED_AT]
    )
    assert collect_sorted_tuples(checks, "age_seconds", "status") == [(None, status)]
