"""Build all models in dependency order. A failed data test blocks downstream models from being published."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.defaults import RUN_AT
from martwright.functions.dates import to_utc_date
from martwright.operators.data_tests import (
    DataTest,
    filter_complete_rows,
    filter_incomplete_rows,
    run_tests,
)
from martwright.operators.stacking import literal_rows
from martwright.plans.deals.enrichment import ENRICHED_DEAL_TESTS, enrich_deals
from martwright.plans.deals.marts import (
    MONTHLY_MART_TESTS,
    SALES_MART_TESTS,
    MonthlyMartTable,
    build_monthly_mart,
    build_sales_mart,
)
from martwright.plans.deals.staging import (
    JSON_COLUMNS,
    STAGED_DEAL_TESTS,
    create_staged_deals_view,
)
from martwright.plans.products.catalog import CATALOG_TESTS, build_catalog
from martwright.plans.products.staging import STAGED_PRODUCT_TESTS, stg_products
from martwright.plans.steps import Outcome, Step, run_steps
from martwright.sources.tables import Table, publish
from martwright.workspace import materialize, new_scratch_path, run_concurrently

# 'strict' uses the staged rows unfiltered; 'quarantine' first moves rows failing a not-null test to a separate table.
MODES = ("strict", "quarantine")


def build_deal_models(
    staged: DataFrame, output: str, run_at: datetime, mode: str
) -> dict[str, Outcome]:
    """Validate the staged and enriched deals and, if they pass, write and validate both sales marts."""
    spark = staged.sparkSession
    staged = _admitted(
        staged, STAGED_DEAL_TESTS, mode, f"{output}/stg_deals_quarantine"
    )
    deals = enrich_deals(staged, to_utc_date(run_at))

    def write_sales_mart() -> Outcome:
        return _write_and_validate(
            Table(spark, f"{output}/sales_mart"),
            build_sales_mart(deals, run_at),
            SALES_MART_TESTS,
        )

    def write_monthly_mart() -> Outcome:
        return _write_and_validate(
            MonthlyMartTable(spark, output),
            build_monthly_mart(deals, run_at),
            MONTHLY_MART_TESTS,
        )

    return run_steps(
        [
            Step("stg_deals", partial(_validate, staged, STAGED_DEAL_TESTS)),
            Step(
                "enriched_deals",
                partial(_validate, deals, ENRICHED_DEAL_TESTS),
                needs=("stg_deals",),
            ),
            Step("sales_mart", write_sales_mart, needs=("enriched_deals",)),
            Step("monthly_mart", write_monthly_mart, needs=("enriched_deals",)),
        ]
    )


def build_product_models(
    staged: DataFrame, output: str, run_at: datetime, mode: str
) -> dict[str, Outcome]:
    """Validate the staged products and, if they pass, write and validate the catalog mart."""
    products = _admitted(
        staged, STAGED_PRODUCT_TESTS, mode, f"{output}/stg_products_quarantine"
    )

    def write_catalog_mart() -> Outcome:
        table = Table(products.sparkSession, f"{output}/catalog_mart")
        return _write_and_validate(
            table, build_catalog(products, run_at), CATALOG_TESTS
        )

    return run_steps(
        [
            Step("stg_products", partial(_validate, products, STAGED_PRODUCT_TESTS)),
            Step("catalog_mart", write_catalog_mart, needs=("stg_products",)),
        ]
    )


def _admitted(
    staged: DataFrame, tests: Sequence[DataTest], mode: str, quarantine_path: str
) -> DataFrame:
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {MODES}, not {mode!r}")
    if mode == "strict":
        return staged
    Table(staged.sparkSession, quarantine_path).replace(
        filter_incomplete_rows(staged, tests)
    )
    return filter_complete_rows(staged, tests)


def _validate(rows: DataFrame, tests: Sequence[DataTest]) -> Outcome:
    return Outcome.of_tests(run_tests(rows, tests))


def _write_and_validate(
    table: Table, rows: DataFrame, tests: Sequence[DataTest]
) -> Outcome:
    table.replace(rows)
    return _validate(table.read(), tests)


def build_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
    modes: Sequence[str] = MODES,
) -> DataFrame:
    """Build and validate all six models under ``output/<mode>`` for each mode, and report their outcomes.

    A model is skipped unless all upstream models passed, leaving its existing table unchanged.
    """
    output = output or new_scratch_path(spark)
    deals, products = run_concurrently(
        spark,
        lambda: materialize(
            create_staged_deals_view(spark, data_dir).drop(*JSON_COLUMNS)
        ),
        lambda: materialize(stg_products(spark, data_dir)),
    )

    def build_models(mode: str) -> dict[str, Outcome]:
        deal_outcomes, product_outcomes = run_concurrently(
            spark,
            partial(build_deal_models, deals, f"{output}/{mode}", run_at, mode),
            partial(build_product_models, products, f"{output}/{mode}", run_at, mode),
        )
        return deal_outcomes | product_outcomes

    report = [
        (
            mode,
            model,
            outcome.status,
            outcome.row_count,
            None if outcome.status == "skipped" else len(outcome.problems),
        )
        for mode in modes
        for model, outcome in build_models(mode).items()
    ]
    schema = (
        "mode string, model string, status string, row_count bigint, failed_tests int"
    )
    return publish(literal_rows(spark, report, schema), f"{output}/build_report")
