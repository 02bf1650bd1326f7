"""Product staging: cast types, normalise categories and deduplicate to one row per product."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.casts import double_to_bigint, double_to_decimal
from martwright.functions.text import trimmed_lower
from martwright.operators.data_tests import not_null, unique
from martwright.operators.latest import latest_per_key
from martwright.sources.raw import read_raw

PRODUCT_DETAILS = [
    "product_title",
    "product_price",
    "product_description",
    "product_category",
    "product_image_url",
    "rating_rate",
    "rating_count",
]
# A product can appear twice in one load, so the remaining columns act as deterministic tie-breakers.
LOAD_ORDER = ["ingested_at", *PRODUCT_DETAILS, "source_name"]

STAGED_PRODUCT_TESTS = [
    *not_null(
        "product_id",
        "product_title",
        "product_price",
        "product_category",
        "ingested_at",
    ),
    *unique("product_id"),
]


@cache
def _staged_columns() -> list[Column]:
    return [
        F.col("id").alias("product_id"),
        F.col("title").alias("product_title"),
        double_to_decimal(F.col("price")).alias("product_price"),
        F.col("description").alias("product_description"),
        trimmed_lower(F.col("category")).alias("product_category"),
        F.col("image").alias("product_image_url"),
        double_to_decimal(F.col("rating_rate")).alias("rating_rate"),
        double_to_bigint(F.col("rating_count")).alias("rating_count"),
        F.col("_ingested_at").alias("ingested_at"),
        F.col("_source").alias("source_name"),
    ]


def cast_products(raw_products: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` followed by the renamed and cast product columns."""
    return raw_products.select(*passthrough_columns, *_staged_columns())


def stage_products(raw_products: DataFrame) -> DataFrame:
    """Return the latest typed row for each product. Rows with a null id are treated as a single product."""
    return latest_per_key(cast_products(raw_products), ["product_id"], LOAD_ORDER)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each product and register the result as the temp view ``stg_products``."""
    staged = stage_products(read_raw(spark, data_dir, "raw_products"))
    staged.createOrReplaceTempView("stg_products")
    return staged
