"""Tests for the business rules of product staging, the catalog mart and the merge, using handcrafted rows."""

from decimal import Decimal

from martwright.defaults import RUN_AT
from martwright.operators.reconcile import collect_differences
from martwright.plans.products.catalog import build_catalog, reconcile_catalog
from martwright.plans.products.merge import product_merge_load
from martwright.plans.products.reports import price_spikes
from martwright.plans.products.staging import stage_products
from tests.support.rows import (
    collect_by_key,
    make_raw_df,
    make_api_product,
    make_product_row,
    make_response_row,
    collect_sorted_tuples,
    write_tables,
)


def staged(spark, *rows: dict):
    return stage_products(make_raw_df(spark, "raw_products", list(rows)))


def test_deduplicates_by_latest_load_and_breaks_ties_on_staged_values(spark):
    products = staged(
        spark,
        make_product_row(1, "2026-01-01", price=9.0),
        make_product_row(1, price=None),
        make_product_row(2, price=1e30),
        make_product_row(2, price=5.0),
        make_product_row(None, title="A", price=8.0),
        make_product_row(None, title="B", price=7.0),
    )
    assert collect_by_key(products, "product_id", "product_price") == {
        1: None,
        2: 5,
        None: 7,
    }


def test_categories_are_normalised_and_thresholds_inclusive(spark):
    products = staged(
        spark,
        make_product_row(1, category=" Toys\t", price=100.0, rating_rate=4.0),
        make_product_row(2, category="toys", price=99.99, rating_rate=3.9),
        make_product_row(3, category="", price=None),
        make_product_row(4, category=None, price=-1.0),
    )
    metric_columns = [
        "product_count",
        "total_catalog_value",
        "highly_rated_product_count",
        "premium_product_count",
    ]
    assert collect_by_key(
        build_catalog(products, RUN_AT), "product_category", *metric_columns
    ) == {
        "toys": (2, Decimal("199.99"), 1, 1),
        "": (1, None, 0, 0),
        None: (1, -1, 0, 0),
    }


def test_catalog_reconciles_to_the_cent(spark):
    mart = build_catalog(staged(spark, make_product_row(1, price=1.005)), RUN_AT)
    assert (
        collect_differences(
            reconcile_catalog(staged(spark, make_product_row(1, price=1.014)), mart)
        )
        == []
    )
    assert collect_differences(
        reconcile_catalog(staged(spark, make_product_row(1, price=1.004)), mart)
    ) == ["total_catalog_value is 1.00 in staging but 1.01 in mart"]


def test_merge_reports_actions_and_is_idempotent(spark, tmp_path, output):
    existing_rows = [
        make_product_row(product_id, "2026-04-01") for product_id in (1, 2, 3)
    ] + [make_product_row(4, "2026-04-30")]
    batch = [
        make_api_product(1, price=None),
        make_api_product(2, category="Kitchen "),
        make_api_product(4, price=1),
        make_api_product(5),
        make_api_product(None),
    ]
    data = write_tables(
        tmp_path / "data",
        raw_products=existing_rows,
        product_responses=[make_response_row("run", batch)],
    )
    columns = ["merge_action", "previous_price", "product_price"]

    first_run = collect_by_key(
        product_merge_load(spark, data, output), "product_id", *columns
    )
    assert first_run == {
        1: ("updated", 20, None),
        2: ("refreshed", 20, 20),
        3: ("untouched", 20, 20),
        4: ("ignored", 20, 20),
        5: ("inserted", None, 20),
    }
    second_run = collect_by_key(
        product_merge_load(spark, data, output), "product_id", *columns
    )
    assert second_run == {
        key: ("untouched" if key == 3 else "ignored", row[2], row[2])
        for key, row in first_run.items()
    }


def test_detects_price_spikes_relative_to_adjacent_prices(spark, tmp_path):
    price_histories = {
        1: [5.0, 500.0, 5.0],
        2: [5.0, 5.0, 500.0],
        3: [5.0, 500.0, 450.0],
        4: [500.0],
        5: [0.0, 5.0],
    }
    rows = [
        make_product_row(product_id, f"2026-01-0{day}", price=price)
        for product_id, history in price_histories.items()
        for day, price in enumerate(history, start=1)
    ]
    spikes = price_spikes(spark, write_tables(tmp_path, raw_products=rows))
    assert collect_sorted_tuples(spikes, "product_id", "price_factor", "is_latest") == [
        (1, 100, False),
        (2, 100, True),
    ]
