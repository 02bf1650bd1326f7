"""Run each model's declared data tests and report failures without blocking the pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.functions.dates import to_utc_date
from martwright.operators.data_tests import DataTest, failure_report, null_columns
from martwright.operators.stacking import union_with_label
from martwright.plans.deals.enrichment import (
    ENRICHED_DEAL_TESTS,
    ENRICHMENT_INPUTS,
    enrich_deals,
)
from martwright.plans.deals.marts import (
    MONTHLY_MART_TESTS,
    SALES_DIMENSIONS,
    SALES_MART_TESTS,
    build_monthly_mart,
    build_sales_mart,
)
from martwright.plans.deals.snapshot import SNAPSHOT_TESTS, build_validity_periods
from martwright.plans.deals.staging import STAGED_DEAL_TESTS, create_staged_deals_view
from martwright.plans.products.catalog import CATALOG_TESTS, build_catalog
from martwright.plans.products.staging import STAGED_PRODUCT_TESTS, stg_products
from martwright.sources.raw import read_raw
from martwright.workspace import materialize, run_concurrently


def product_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the nine data tests on the product models."""
    products = stg_products(spark, data_dir)
    reports = {
        "stg_products": failure_report(products, STAGED_PRODUCT_TESTS),
        "catalog_mart": failure_report(build_catalog(products, RUN_AT), CATALOG_TESTS),
    }
    return union_with_label("model", reports)


def deal_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 22 data tests on the deal models and the snapshot."""
    view = create_staged_deals_view(spark, data_dir)
    required_columns = {"deal_id", *SALES_DIMENSIONS, *ENRICHMENT_INPUTS}
    staged, snapshot = run_concurrently(
        spark,
        lambda: materialize(
            view.select(
                [column for column in view.columns if column in required_columns]
            )
        ),
        lambda: build_validity_periods(read_raw(spark, data_dir, "raw_deals"))[-1],
    )
    deals = enrich_deals(staged, to_utc_date(RUN_AT))
    reports = {
        "stg_deals": failure_report(staged, STAGED_DEAL_TESTS),
        "enriched_deals": failure_report(deals, ENRICHED_DEAL_TESTS),
        "sales_mart": failure_report(build_sales_mart(deals, RUN_AT), SALES_MART_TESTS),
        "monthly_mart": failure_report(
            build_monthly_mart(deals, RUN_AT), MONTHLY_MART_TESTS
        ),
        "deal_snapshot": failure_report(snapshot, SNAPSHOT_TESTS),
    }
    return union_with_label("model", reports)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged row and column that fails a not-null test, so that it can be fixed at the source."""

    def find_null_violations(
        df: DataFrame, tests: Sequence[DataTest], id_column: str, loaded_at_column: str
    ) -> DataFrame:
        return df.select(
            F.explode(null_columns(tests)).alias("column_name"),
            F.col(id_column).cast("string").alias("record_id"),
            F.col(loaded_at_column).alias("loaded_at"),
        )

    violations_by_model = {
        "stg_deals": find_null_violations(
            create_staged_deals_view(spark, data_dir),
            STAGED_DEAL_TESTS,
            "deal_id",
            "airbyte_extracted_at",
        ),
        "stg_products": find_null_violations(
            stg_products(spark, data_dir),
            STAGED_PRODUCT_TESTS,
            "product_id",
            "ingested_at",
        ),
    }
    return union_with_label("model", violations_by_model)
