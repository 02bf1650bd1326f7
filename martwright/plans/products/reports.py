"""Catalog reports: category rankings, top-rated products, price history and price outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.decimals import exact_subtract, ratio
from martwright.operators.joins import join_null_safe
from martwright.operators.latest import latest_per_key
from martwright.operators.windows import (
    Lead,
    Lag,
    Rank,
    SkewAwareWindows,
    PartitionSum,
    with_windows,
)
from martwright.plans.products.catalog import (
    HIGH_RATING,
    PREMIUM_PRICE,
    compute_catalog_metrics,
    aggregate_category_totals,
)
from martwright.plans.products.staging import LOAD_ORDER, stg_products, cast_products
from martwright.sources.raw import read_raw
from martwright.workspace import materialize


def rank_categories(catalog: DataFrame) -> DataFrame:
    """Rank categories by descending catalog value. Ties share a rank, and nulls sort last."""
    catalog_value = F.col("total_catalog_value")
    ranked = with_windows(
        catalog,
        [],
        [catalog_value.desc_nulls_last()],
        value_rank=Rank(),
        all_value=PartitionSum("total_catalog_value"),
    )
    return ranked.select(
        "product_category",
        "product_count",
        "total_catalog_value",
        F.col("value_rank").cast("int"),
        ratio(catalog_value, "all_value").alias("value_share"),
        (F.col("highly_rated_product_count") > 0).alias("has_highly_rated"),
        (F.col("premium_product_count") > 0).alias("has_premium"),
    )


def get_top_rated_products(products: DataFrame, per_category: int) -> DataFrame:
    """Return the top highly rated products per category, with the ratio of their price to the category average."""
    output_columns = [
        "product_id",
        "product_title",
        "product_price",
        "rating_rate",
        "rating_count",
    ]
    products = materialize(products.select("product_category", *output_columns))
    # Spark also applies the rank limit before the shuffle, so each task shuffles few rows even for a large category.
    rating_window = Window.partitionBy("product_category").orderBy(
        F.desc("rating_rate"), F.desc_nulls_last("rating_count"), "product_id"
    )
    top_products = (
        products.where(f"product_id is not null and rating_rate >= {HIGH_RATING}")
        .withColumn("category_rank", F.row_number().over(rating_window))
        .where(F.col("category_rank") <= per_category)
    )
    averages = compute_catalog_metrics(aggregate_category_totals(products)).select(
        "product_category", "average_product_price"
    )
    return join_null_safe(top_products, averages, ["product_category"]).select(
        "product_category",
        "category_rank",
        *output_columns,
        F.coalesce(F.col("product_price") >= PREMIUM_PRICE, F.lit(False)).alias(
            "is_premium"
        ),
        ratio("product_price", "average_product_price").alias("price_ratio"),
    )


def build_price_periods(raw_products: DataFrame) -> DataFrame:
    """Collapse each product's consecutive same-price loads into validity periods, with the previous and next prices."""
    loads = (
        SkewAwareWindows.of(
            cast_products(raw_products).where("product_id is not null"), ["product_id"]
        )
        .transform(
            lambda df: latest_per_key(df, ["product_id", "ingested_at"], LOAD_ORDER)
        )
        .where("product_price is not null")
        .select(
            F.col("ingested_at").alias("valid_from"),
            "product_price",
            F.lit(1).alias("one"),
        )
        .with_windows(
            ["valid_from"],
            previous_price=Lag("product_price"),
            load_no=Rank(),
            all_loads=PartitionSum("one"),
        )
    )
    period_starts = loads.where("product_price is distinct from previous_price")
    periods = period_starts.with_windows(
        ["valid_from"],
        valid_to=Lead("valid_from"),
        next_price=Lead("product_price"),
        next_load_no=Lead("load_no"),
    )
    return periods.rows().select(
        "product_id",
        "valid_from",
        "valid_to",
        "product_price",
        "previous_price",
        exact_subtract(F.col("product_price"), F.col("previous_price")).alias(
            "price_change"
        ),
        F.expr("coalesce(next_load_no, all_loads + 1) - load_no").alias("loads"),
        "next_price",
    )


def find_price_outliers(periods: DataFrame, factor: int) -> DataFrame:
    """Return periods priced at least ``factor`` times the higher of the previous and next prices, ignoring nulls."""
    baseline_price = F.greatest("previous_price", "next_price")
    return periods.where(
        (baseline_price > 0) & (ratio("product_price", baseline_price) >= factor)
    ).select(
        "product_id",
        "valid_from",
        "valid_to",
        "product_price",
        baseline_price.alias("usual_price"),
        ratio("product_price", baseline_price).alias("price_factor"),
        F.isnull("valid_to").alias("is_latest"),
    )


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by catalog value and flag those with highly rated or premium products."""
    return rank_categories(
        compute_catalog_metrics(
            aggregate_category_totals(stg_products(spark, data_dir))
        )
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, per_category: int = 5
) -> DataFrame:
    """List the top highly rated products per category, with their price relative to the category average."""
    return get_top_rated_products(stg_products(spark, data_dir), per_category)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history from the raw product loads."""
    return build_price_periods(read_raw(spark, data_dir, "raw_products")).drop(
        "next_price"
    )


def price_spikes(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Find prices far above those of adjacent periods, such as cents loaded as whole currency units."""
    return find_price_outliers(
        build_price_periods(read_raw(spark, data_dir, "raw_products")), factor
    )
