"""Check the main queries' physical plans for what drives cost at scale: scans, shuffles and pushdown."""

import re

import pytest

from martwright import queries
from martwright.defaults import RUN_AT
from martwright.operators.merge import filter_newer_rows
from martwright.plans.deals.compaction import compact_raw_deals
from martwright.plans.deals.enrichment import create_enriched_deals_view
from martwright.plans.deals.marts import build_monthly_mart
from martwright.plans.deals.staging import extracted_before
from martwright.plans.history.versions import group_extracts_by_deal
from martwright.plans.products.ingest import build_raw_product_rows
from martwright.plans.products.responses import get_selected_responses, summarize_runs
from martwright.sources.raw import read_raw
from martwright.sources.tables import KeyedTable
from tests.support.rows import make_deal_row, write_tables


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", "100000")
    settings("spark.sql.debug.maxToStringFields", "100")

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "name",
    "stg_deals enriched_deals stg_products deal_history close_date_slippage deals_as_of deal_associations".split(),
)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, awkward_data, plan_of, name
):
    plan = plan_of(queries.QUERIES[name](spark, awkward_data))
    assert (len(get_scanned_columns(plan)), count_shuffles(plan)) == (1, 1)
    assert "Python" not in plan


def test_staging_drops_superseded_rows_before_shuffle(spark, awkward_data, plan_of):
    _, before_shuffle = plan_of(queries.stg_deals(spark, awkward_data)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_monthly_mart_prunes_unused_columns(spark, awkward_data, plan_of):
    plan = plan_of(
        build_monthly_mart(create_enriched_deals_view(spark, awkward_data), RUN_AT)
    )
    (columns,) = get_scanned_columns(plan)
    assert len(columns) == 15 and "properties" not in columns
    assert count_shuffles(plan) == 2 and "partial_sum" in plan


def test_freshness_reads_one_column_per_source(spark, awkward_data, plan_of):
    plan = plan_of(queries.source_freshness(spark, awkward_data))
    assert get_scanned_columns(plan) == [{"_airbyte_extracted_at"}, {"_ingested_at"}]


def test_extraction_cutoff_is_pushed_down(spark, awkward_data, plan_of):
    plan = plan_of(
        read_raw(spark, awkward_data, "raw_deals").where(extracted_before(RUN_AT))
    )
    assert "LessThan(_airbyte_extracted_at,2026-05-03)" in plan


def test_merge_shuffles_once_and_scans_only_key_and_ordering_columns(
    spark, output, plan_of
):
    df = spark.range(10).selectExpr(
        "id % 3 as key", "id as version", "string(id) as payload"
    )
    table = KeyedTable(spark, output, ["key"])
    table.upsert(df)
    plan = plan_of(filter_newer_rows(table, df, ["version"]))
    assert (get_scanned_columns(plan), count_shuffles(plan)) == (
        [{"key", "version"}],
        1,
    )


def test_ingestion_scans_and_shuffles_response_bodies_once(
    spark, awkward_data, plan_of
):
    plan = plan_of(
        build_raw_product_rows(
            get_selected_responses(
                summarize_runs(read_raw(spark, awkward_data, "product_responses"))
            )
        )
    )
    assert (len(get_scanned_columns(plan)), count_shuffles(plan)) == (1, 1)


def test_compaction_groups_by_hash_and_shuffles_wide_rows_once(
    spark, awkward_data, plan_of
):
    plan = plan_of(compact_raw_deals(read_raw(spark, awkward_data, "raw_deals")))
    assert count_shuffles(plan) == 2 and "sha2" in plan
    assert not any(
        "properties" in line for line in plan.splitlines() if "Aggregate" in line
    )


def test_compaction_sorts_wide_rows_once_and_buffers_one_at_a_time(
    spark, awkward_data, plan_of
):
    compacted_df = compact_raw_deals(read_raw(spark, awkward_data, "raw_deals"))
    after_shuffle = plan_of(compacted_df.sortWithinPartitions("extracted_month")).split(
        "Exchange"
    )[0]
    (window_keys,) = re.findall(r"Window \[.*\], \[(.*)\], \[.*\]", after_shuffle)
    assert "_place" in window_keys and after_shuffle.count("Sort ") == 1


def test_hot_key_filter_is_pushed_down(spark, tmp_path, huge, plan_of):
    data_dir = write_tables(
        tmp_path,
        raw_deals=[make_deal_row("calm"), *(make_deal_row("busy") for _ in range(100))],
    )
    assert "EqualTo(id,busy)" in plan_of(
        group_extracts_by_deal(read_raw(spark, data_dir, "raw_deals")).crowded
    )
