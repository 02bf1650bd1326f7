from martwright.plans.quality.gate import build_gate
from martwright.sources.tables import read_table
from tests.support.rows import (
    collect_by_key,
    make_deal_row,
    make_product_row,
    collect_sorted_tuples,
    write_tables,
)


def collect_outcomes(report) -> dict[str, tuple]:
    return collect_by_key(report, "model", "status", "row_count", "failed_tests")


def test_failed_model_leaves_downstream_marts_unchanged_and_unrelated_models_still_build(
    spark, tmp_path, output
):
    valid_data = write_tables(
        tmp_path / "sound", raw_deals=[make_deal_row("1", amount="5")]
    )
    build_gate(spark, valid_data, output, modes=["strict"])
    invalid_data = write_tables(
        tmp_path / "broken",
        raw_deals=[make_deal_row(None, pipeline_id=None)],
        raw_products=[make_product_row(1)],
    )

    assert collect_outcomes(
        build_gate(spark, invalid_data, output, modes=["strict"])
    ) == {
        "stg_deals": ("fail", 1, 2),
        "enriched_deals": ("skipped", None, None),
        "sales_mart": ("skipped", None, None),
        "monthly_mart": ("skipped", None, None),
        "stg_products": ("pass", 1, 0),
        "catalog_mart": ("pass", 1, 0),
    }
    assert collect_sorted_tuples(
        read_table(spark, f"{output}/strict/sales_mart"), "total_effective_amount"
    ) == [(5,)]


def test_quarantines_invalid_latest_version_and_failed_mart_does_not_block_sibling(
    spark, tmp_path, output
):
    deals = [
        make_deal_row("1", "2026-01-01"),
        make_deal_row("1", deal_stage_id=None),
        make_deal_row("2", created_at=None),
    ]
    data = write_tables(
        tmp_path / "data",
        raw_deals=deals,
        raw_products=[make_product_row(1, price=None)],
    )

    outcomes = collect_outcomes(build_gate(spark, data, output, modes=["quarantine"]))

    assert (outcomes["stg_deals"], outcomes["sales_mart"]) == (
        ("pass", 1, 0),
        ("pass", 1, 0),
    )
    assert (outcomes["monthly_mart"], outcomes["catalog_mart"]) == (
        ("fail", 1, 1),
        ("pass", 0, 0),
    )
    quarantined = read_table(spark, f"{output}/quarantine/stg_deals_quarantine")
    assert collect_by_key(quarantined, "deal_id", "failed_tests") == {
        "1": ["not_null(deal_stage_id)"]
    }
