"""Compare the built-in queries with their reference SQL on sample, edge-case and empty tables."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from martwright.definitions import sql_files
from martwright.queries import QUERIES
from tests.support.scale import small_counts_as_huge
from tests.support.sql import assert_same_rows, run_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]
# Queries that use a different code path for hot keys or large stored tables.
SIZE_AWARE_QUERIES = """
    source_fallback product_merge_load category_ranking product_price_history price_spikes deal_merge_load
    monthly_mart_changed_months late_row_overrides duplicate_deals run_log_health run_log_outages
    deal_history deal_field_changes close_date_slippage deals_as_of stage_transitions stage_durations stage_funnel
    amount_bucket_summary owner_leaderboard neglected_open_deals account_groups company_summary
    raw_deals_compaction company_dimension stream_monthly_mart stream_deal_history stream_catalog_mart
""".split()


def compare_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the comparisons selected for a test class concurrently, since a single query leaves cores idle."""

    def compare(name: str) -> None:
        actual = QUERIES[name](spark, data_dir).toArrow()
        if name in QUERIES_WITH_SQL:
            assert_same_rows(actual, run_reference_sql(name, data_dir))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in reversed(query_names)}


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, sample_data):
        return compare_selected_queries(request, spark, str(sample_data / "sf0.001"))

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnEdgeCaseData:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward_data):
        return compare_selected_queries(request, spark, awkward_data)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_runs_and_matches_reference_sql_if_defined(self, comparisons, name):
        comparisons[name].result()


class TestOnLargeTableCodePaths:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward_data):
        with small_counts_as_huge():
            return compare_selected_queries(request, spark, awkward_data)

    @pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
    def test_query_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, empty_data):
        return compare_selected_queries(request, spark, empty_data)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_runs_and_matches_reference_sql_if_defined(self, comparisons, name):
        comparisons[name].result()


def test_all_queries_are_documented_and_require_only_spark_and_data_dir():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        parameters = inspect.signature(query).parameters.values()
        assert [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ], name
        assert query.__doc__ and f"| `{name}`" in query_docs, name


def test_all_mart_columns_are_documented(spark, empty_data):
    data_dictionary = (Path(__file__).parents[1] / "docs" / "marts.md").read_text(
        encoding="utf-8"
    )
    for mart in ("sales_mart", "monthly_mart", "catalog_mart"):
        assert [
            column
            for column in QUERIES[mart](spark, empty_data).columns
            if f"`{column}`" not in data_dictionary
        ] == []
