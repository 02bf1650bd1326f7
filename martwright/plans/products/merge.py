"""Incrementally upsert newly ingested products into the current products table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.merge import describe_merge, upsert_latest
from martwright.plans.products.ingest import product_ingest
from martwright.plans.products.staging import (
    PRODUCT_DETAILS,
    stage_products,
    stg_products,
    cast_products,
)
from martwright.sources.tables import KeyedTable
from martwright.workspace import new_scratch_path


def merge_products(table: KeyedTable, raw_batch: DataFrame) -> DataFrame:
    """Upsert raw products with a non-null id and return the table with each row's merge action.

    A batch row replaces the existing row only if it was ingested strictly later. It is marked 'updated' if any
    detail column changed and 'refreshed' otherwise. All other rows are 'inserted', 'ignored' or 'untouched'.
    """
    products_with_id = raw_batch.where("id is not null")
    upsert_latest(table, stage_products(products_with_id), ["ingested_at"])
    merged = describe_merge(table, cast_products(products_with_id), PRODUCT_DETAILS)
    action = F.col("merge_action")
    details_match = F.struct("product_id", *PRODUCT_DETAILS) == F.col("replaced")
    is_unchanged = action.isin("ignored", "untouched")
    return merged.select(
        "product_id",
        *PRODUCT_DETAILS,
        "ingested_at",
        F.when(details_match, "refreshed").otherwise(action).alias("merge_action"),
        F.when(is_unchanged, F.col("product_price"))
        .otherwise(F.col("replaced.product_price"))
        .alias("previous_price"),
    )


def product_merge_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert products from the landed responses into the current products table and report the changes.

    If the table does not exist under ``output``, it is initialised from the staged products.
    """
    table = KeyedTable(
        spark, f"{output or new_scratch_path(spark)}/current_products", ["product_id"]
    )
    if not table.exists():
        table.replace(stg_products(spark, data_dir).where("product_id is not null"))
    return merge_products(table, product_ingest(spark, data_dir))
