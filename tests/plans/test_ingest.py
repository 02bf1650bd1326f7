"""Test ingestion of landed API responses. All responses, including the invalid ones, are synthetic."""

import pytest

from martwright.plans.products.ingest import product_ingest, product_ingest_log
from martwright.plans.products.payload_files import land_responses, read_landed_products
from martwright.plans.products.responses import explain_fallback
from martwright.sources.tables import read_table
from tests.support.faults import InjectedError, failing_commits
from tests.support.rows import (
    collect_by_key,
    make_raw_df,
    make_api_product,
    make_log_row,
    make_response_row,
    collect_sorted_tuples,
    write_tables,
)

RESPONSES = [
    make_response_row("primary", [make_api_product(1), make_api_product(1)]),
    make_response_row(
        "primary", {"products": [make_api_product(2)]}, rank=2, received_at="2026-04-01"
    ),
    make_response_row("fallback", [make_api_product(3)], http_status=503),
    make_response_row("fallback", {"products": [make_api_product(4)]}, rank=2),
    make_response_row("empty", []),
    make_response_row("empty", {"products": [make_api_product(5)]}, rank=2),
    make_response_row("dead", None, http_status=None),
    make_response_row("dead", "<html>", rank=2),
] * 2


@pytest.fixture
def data(tmp_path):
    existing_log_rows = [make_log_row("earlier", "success", "2026-01-01")] * 2
    return write_tables(
        tmp_path / "data",
        product_responses=RESPONSES,
        ingestion_run_log=existing_log_rows,
    )


def collect_log_rows(log_df) -> list[tuple]:
    return collect_sorted_tuples(
        log_df.where("run_id != 'earlier'"), "run_id", "status", "rows_loaded"
    )


def test_each_run_selects_first_usable_source(spark):
    runs = explain_fallback(make_raw_df(spark, "product_responses", RESPONSES))
    assert collect_by_key(
        runs,
        "run_id",
        "status",
        "source_rank",
        "product_count",
        "failed_attempts",
        "last_error",
    ) == {
        "primary": ("success", 1, 2, 0, None),
        "fallback": ("success", 2, 1, 1, "http_error"),
        "empty": ("success", 1, 0, 0, None),
        "dead": ("failed", None, None, 2, "bad_json"),
    }


def test_load_overwrites_table_unless_no_run_has_a_usable_response(
    spark, data, tmp_path, output, caplog
):
    assert collect_sorted_tuples(product_ingest(spark, data, output), "id") == [
        (1,),
        (1,),
        (4,),
    ]
    new_data = write_tables(
        tmp_path / "newer",
        product_responses=[make_response_row("next", [make_api_product(9)])],
    )
    assert collect_sorted_tuples(product_ingest(spark, new_data, output), "id") == [
        (9,)
    ]
    invalid_data = write_tables(
        tmp_path / "unusable", product_responses=[make_response_row("last", "<html>")]
    )
    assert collect_sorted_tuples(product_ingest(spark, invalid_data, output), "id") == [
        (9,)
    ]
    assert "no run has a usable response" in caplog.text


def test_logs_each_run_once_and_preserves_existing_log_rows(spark, data, output):
    product_ingest_log(spark, data, output)
    log_df = product_ingest_log(spark, data, output)
    assert collect_log_rows(log_df) == [
        ("dead", "failed", 0),
        ("empty", "success", 0),
        ("fallback", "success", 1),
        ("primary", "success", 2),
    ]
    assert log_df.where("run_id = 'earlier'").count() == 2
    assert "bad_json" in log_df.where("run_id = 'dead'").first().error_message
    assert read_table(spark, f"{output}/raw_products").count() == 3


def test_failed_load_logs_row_count_then_raises_and_succeeds_on_retry(
    spark, data, output
):
    with failing_commits("raw_products"), pytest.raises(InjectedError):
        product_ingest_log(spark, data, output)
    primary_log = read_table(spark, f"{output}/ingestion_run_log").where(
        "run_id = 'primary'"
    )
    assert collect_log_rows(primary_log) == [("primary", "failed", 2)]
    assert "raw_products could not be committed" in primary_log.first().error_message

    primary_log = product_ingest_log(spark, data, output).where("run_id = 'primary'")
    assert collect_log_rows(primary_log) == [
        ("primary", "failed", 2),
        ("primary", "success", 2),
    ]


def test_log_write_failure_does_not_mask_load_error(spark, data, empty_data, output):
    product_ingest_log(spark, empty_data, output)
    with failing_commits("raw_products"), failing_commits("ingestion_run_log"):
        with pytest.raises(InjectedError, match="raw_products"):
            product_ingest_log(spark, data, output)


def test_read_landed_products_parses_valid_responses_and_counts_rejected(spark, output):
    land_responses(make_raw_df(spark, "product_responses", RESPONSES), output)
    products, rejected_counts = read_landed_products(spark, output)
    assert collect_sorted_tuples(products, "id", "element_no") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (4, 1),
        (5, 1),
    ]
    assert rejected_counts == {"http_error": 1, "no_answer": 1, "bad_json": 1}
