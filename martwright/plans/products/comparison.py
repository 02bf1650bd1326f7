"""Compare the primary and fallback product sources for runs where both returned a valid response."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.latest import first_per_key
from martwright.plans.products.ingest import build_raw_product_rows
from martwright.plans.products.staging import PRODUCT_DETAILS, cast_products
from martwright.sources.payloads import with_verdict
from martwright.sources.raw import read_raw

PRIMARY, FALLBACK = 1, 2


def compare_sources(responses: DataFrame) -> DataFrame:
    """Return one row per run and product in either source, listing the staged fields that differ.

    Only the first valid payload per run and source is shuffled, and payloads are exploded only for runs with both.
    """
    rank = F.col("source_rank")
    valid = with_verdict(responses.where(rank.isin(PRIMARY, FALLBACK))).where(
        "verdict = 'ok'"
    )
    deduplicated = first_per_key(valid, ["run_id", "source_rank"], ["response_id"])
    paired = deduplicated.withColumn(
        "sources", F.count("*").over(Window.partitionBy("run_id"))
    ).where("sources = 2")
    products = cast_products(
        build_raw_product_rows(paired, "run_id", "source_rank"), "run_id", "source_rank"
    )

    # Rows from one response share an ingestion timestamp, so match staging's tie-breaker: the max details struct.
    details = F.struct(*PRODUCT_DETAILS)
    agg_exprs = {
        name: F.max(F.when(rank == src, details))
        for name, src in (("first", PRIMARY), ("second", FALLBACK))
    }
    by_product = products.where("product_id is not null").groupBy(
        "run_id", "product_id"
    )
    pivoted = by_product.agg(
        *(agg_expr.alias(name) for name, agg_expr in agg_exprs.items())
    )
    primary = F.col("first")
    fallback = F.col("second")
    differing = F.concat_ws(
        ",",
        *(
            F.when(~primary[name].eqNullSafe(fallback[name]), name)
            for name in PRODUCT_DETAILS
        )
    )
    outcome = (
        F.when(fallback.isNull(), "only_primary")
        .when(primary.isNull(), "only_fallback")
        .when(differing == "", "same")
        .otherwise("different")
    )
    return pivoted.select(
        "run_id",
        "product_id",
        outcome.alias("outcome"),
        F.when(outcome == "different", differing).alias("differing_fields"),
        primary["product_price"].alias("primary_price"),
        fallback["product_price"].alias("fallback_price"),
    )


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how switching to the fallback source would change each product in the catalog."""
    return compare_sources(read_raw(spark, data_dir, "product_responses"))
