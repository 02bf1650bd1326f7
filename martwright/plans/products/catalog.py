"""The catalog mart: counts, prices and ratings per product category."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.functions.decimals import ratio
from martwright.operators.data_tests import not_null, unique
from martwright.operators.reconcile import collect_differences, reconcile
from martwright.plans.products.staging import stg_products
from martwright.sources.tables import publish
from martwright.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Inclusive thresholds for classifying a product as highly rated or premium.
HIGH_RATING = 4
PREMIUM_PRICE = 100

# Staging columns required to build the mart.
CATALOG_INPUTS = ["product_category", "product_price", "rating_rate", "rating_count"]
CATALOG_TESTS = [
    *not_null("product_category", "product_count"),
    *unique("product_category"),
]

# Additive measures that can be summed or subtracted across product groups; the mart's averages derive from them.
ADDITIVE_TOTALS = {
    "product_count": "count(*)",
    "priced_count": "count(product_price)",
    "price_sum": "sum(product_price)",
    "rated_count": "count(rating_rate)",
    "rate_sum": "sum(rating_rate)",
    "voted_count": "count(rating_count)",
    "vote_sum": "sum(rating_count)",
    "highly_rated_product_count": f"count_if(rating_rate >= {HIGH_RATING})",
    "premium_product_count": f"count_if(product_price >= {PREMIUM_PRICE})",
}


def aggregate_category_totals(products: DataFrame) -> DataFrame:
    """Aggregate staged products into additive totals and a price range per category."""
    return products.groupBy("product_category").agg(
        *(F.expr(agg_expr).alias(name) for name, agg_expr in ADDITIVE_TOTALS.items()),
        F.min("product_price").alias("min_product_price"),
        F.max("product_price").alias("max_product_price"),
    )


def compute_catalog_metrics(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the mart columns from ``aggregate_category_totals`` output and append ``passthrough_cols``.

    Sums and averages are null if a category has no non-null values.
    """
    return totals.select(
        "product_category",
        "product_count",
        "min_product_price",
        "max_product_price",
        ratio("price_sum", "priced_count").alias("average_product_price"),
        F.expr("if(priced_count > 0, price_sum, null)").alias("total_catalog_value"),
        ratio("rate_sum", "rated_count").alias("average_rating"),
        F.expr("if(voted_count > 0, vote_sum, null)").alias("total_rating_count"),
        "highly_rated_product_count",
        "premium_product_count",
        *passthrough_cols,
    )


def build_catalog(products: DataFrame, run_at: datetime) -> DataFrame:
    """Build the catalog mart from staged products. Null and empty categories form separate groups."""
    return compute_catalog_metrics(aggregate_category_totals(products)).withColumn(
        "mart_updated_at", F.lit(run_at)
    )


def reconcile_catalog(products: DataFrame, mart: DataFrame) -> DataFrame:
    """Reconcile the product count and total value (to the cent) between staging and the mart.

    An empty mart has a null count, so it always fails reconciliation, even if staging is also empty.
    """

    def compute_totals(df: DataFrame, count: str, value: str) -> DataFrame:
        return df.selectExpr(
            f"{count} as total_products",
            f"cast({value} as decimal(38,2)) as total_catalog_value",
        )

    layers = {
        "staging": compute_totals(products, "count(*)", "sum(product_price)"),
        "mart": compute_totals(mart, "sum(product_count)", "sum(total_catalog_value)"),
    }
    return reconcile(layers, null_as_zero=["total_catalog_value"])


def catalog_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Overwrite the catalog mart and return its rows."""
    return publish(
        build_catalog(stg_products(spark, data_dir), run_at),
        f"{output or new_scratch_path(spark)}/catalog_mart",
    )


def catalog_reconcile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write the catalog mart and reconcile its product count and total value against staging."""
    products = materialize(stg_products(spark, data_dir).select(CATALOG_INPUTS))
    mart = publish(
        build_catalog(products, run_at),
        f"{output or new_scratch_path(spark)}/catalog_mart",
    )
    reconciled = materialize(reconcile_catalog(products, mart))
    differences = collect_differences(reconciled)
    for difference in differences:
        log.error("The catalog mart does not reconcile: %s", difference)
    return reconciled.drop("differences").withColumn("passed", F.lit(not differences))
