import pytest

from martwright.operators.data_tests import (
    DataTestResult,
    accepted_values,
    filter_complete_rows,
    failing_values,
    failure_report,
    filter_incomplete_rows,
    not_null,
    run_tests,
    unique,
)
from tests.support.rows import make_df, collect_sorted_tuples

TESTS = [
    *not_null("id", "status"),
    *unique("id"),
    *accepted_values(["open", "won"], "status"),
]


@pytest.fixture
def model(spark):
    rows = [(1, "open"), (1, "Open"), (1, "Open"), (2, ""), (None, "won"), (None, None)]
    return make_df(spark, rows, "id int, status string")


def test_counts_failures_per_data_test(model):
    failures = {
        "not_null(id)": 2,
        "not_null(status)": 1,
        "unique(id)": 1,
        "accepted_values(status)": 2,
    }
    assert run_tests(model, TESTS) == DataTestResult(6, failures)


def test_empty_model_passes(model):
    assert run_tests(model.limit(0), TESTS) == DataTestResult(0, {})


def test_report_includes_passing_tests(model):
    report = failure_report(model.where("id = 2"), TESTS)
    assert collect_sorted_tuples(
        report, "column_name", "test_name", "failures", "status"
    ) == [
        ("id", "not_null", 0, "pass"),
        ("id", "unique", 0, "pass"),
        ("status", "accepted_values", 1, "fail"),
        ("status", "not_null", 0, "pass"),
    ]


def test_failing_values_include_occurrence_counts(model):
    failures = failing_values(model, TESTS[2:])
    assert collect_sorted_tuples(failures, *failures.columns) == [
        ("id", "1", 3),
        ("status", "", 1),
        ("status", "Open", 2),
    ]


def test_separates_incomplete_rows_and_lists_their_failed_tests(model):
    complete = filter_complete_rows(model, TESTS)
    incomplete = filter_incomplete_rows(model, TESTS)
    assert complete.count() == 4
    assert collect_sorted_tuples(incomplete, "failed_tests") == [
        (["not_null(id)"],),
        (["not_null(id)", "not_null(status)"],),
    ]
