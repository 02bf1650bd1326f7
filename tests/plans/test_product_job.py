import pytest

from martwright.defaults import RUN_AT
from martwright.plans.products.job import (
    ProductJob,
    product_elt_resume,
    product_elt_run,
)
from martwright.sources.raw import read_raw
from martwright.sources.tables import list_published_tables
from tests.support.faults import InjectedError, failing_commits
from tests.support.rows import (
    collect_by_key,
    make_api_product,
    make_response_row,
    collect_sorted_tuples,
    write_tables,
)

# The malformed response body is synthetic test data.
FAILED_RUN_RESPONSE = make_response_row("dead", "<html>")


@pytest.fixture
def data(tmp_path):
    responses = [
        make_response_row(
            "run",
            [
                make_api_product(1),
                make_api_product(1),
                make_api_product(2, category="Toys", price=5),
            ],
            received_at="2026-04-20",
        )
    ]
    return write_tables(
        tmp_path / "data", product_responses=[*responses, FAILED_RUN_RESPONSE]
    )


@pytest.fixture
def job(spark, data, output):
    return ProductJob(read_raw(spark, data, "product_responses"), output, RUN_AT)


def test_run_reports_each_step_and_continues_after_warning(spark, data):
    report = product_elt_run(spark, data)
    assert collect_sorted_tuples(report, *report.columns) == [
        (1, "ingest", "pass", 3, None),
        (2, "freshness", "warn", None, None),
        (3, "staging", "pass", 2, 25),
        (4, "mart", "pass", 2, 25),
        (5, "reconcile", "pass", 2, 25),
    ]


@pytest.mark.parametrize(
    ("landed", "steps_passed"),
    [
        (FAILED_RUN_RESPONSE, 0),
        (make_response_row("run", [make_api_product(1)], received_at="2026-03-01"), 1),
        (make_response_row("run", [make_api_product(None)]), 2),
    ],
    ids=["no_usable_response", "stale", "product_without_id"],
)
def test_failed_step_skips_downstream_steps(
    spark, tmp_path, output, landed, steps_passed
):
    report = product_elt_run(
        spark, write_tables(tmp_path / "data", product_responses=[landed]), output
    )
    expected = ["pass"] * steps_passed + ["fail"] + ["skipped"] * (4 - steps_passed)
    assert [
        status for _, status in collect_sorted_tuples(report, "step_no", "status")
    ] == expected
    assert "ingestion_run_log" in list_published_tables(spark, output)
    assert "catalog_mart" not in list_published_tables(spark, output)


@pytest.mark.parametrize("table", ["raw_products", "ingestion_run_log", "catalog_mart"])
def test_resume_after_crash_is_idempotent(spark, data, output, job, table):
    with failing_commits(table), pytest.raises(InjectedError):
        job.run()
    for _ in range(2):
        mart = product_elt_resume(spark, data, output)
        assert collect_by_key(
            mart, "product_category", "total_catalog_value", "logged_runs"
        ) == {
            "kitchen": (20, 2),
            "toys": (5, 2),
        }
    assert job.mart.latest().version == 1


@pytest.mark.parametrize("table", ["raw_products", "stg_products"])
def test_retries_transient_failure_and_logs_only_final_outcome(job, table):
    with failing_commits(table, times=1):
        assert job.run()["reconcile"].succeeded
    assert collect_sorted_tuples(job.run_log.read(), "run_id", "status") == [
        ("dead", "failed"),
        ("run", "success"),
    ]
