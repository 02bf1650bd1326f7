"""Lightweight profiling of the raw tables: completeness, cardinality, hot keys and activity."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import utc_date
from martwright.operators.stacking import pad_keys, union_with_label
from martwright.plans.history.versions import get_timestamped_extracts
from martwright.sources.raw import read_raw

# An HLL sketch with 2^14 registers takes at most 16 KB and has a standard error of about 0.8%.
SKETCH_BITS = 14
# Per-partition sketches are pre-merged into this many groups so that no single task receives them all.
NUM_MERGE_GROUPS = 512
HOT_KEY_COLUMNS = (
    "id",
    "properties_hs_primary_associated_company",
    "properties_hubspot_owner_id",
)


def profile_raw_products(raw_df: DataFrame) -> DataFrame:
    """Return one row with the row count, exact distinct id count, required-column null counts and latest load time."""
    return raw_df.selectExpr(
        "count(*) as total_rows",
        "count(distinct id) as distinct_products",
        *(
            f"count_if({column} is null) as missing_{column}"
            for column in ("id", "title", "price", "category")
        ),
        "max(_ingested_at) as latest_ingested_at",
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("_group")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in one scan, shuffling only aggregates."""
    # Hash first so that the HLL sketch can handle doubles, timestamps and empty strings.
    hashed_df = df.selectExpr(
        *(
            f"if(`{name}` is null, null, xxhash64(`{name}`)) as `{name}`"
            for name in df.columns
        )
    )
    profile_exprs = (F.expr(f"""struct(
                '{column}' as column_name,
                count(*) as all_rows,
                count(`{column}`) as filled_rows,
                hll_sketch_agg(`{column}`, {SKETCH_BITS}) as sketch
            )""") for column in df.columns)
    partial_df = (
        hashed_df.groupBy(_merge_group())
        .agg(F.array(*profile_exprs).alias("profiles"))
        .select(F.inline("profiles"))
    )
    return (
        pad_keys(partial_df, "column_name", F.lit(df.columns))
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("all_rows")).alias("total_rows"),
            F.zeroifnull(F.sum("all_rows") - F.sum("filled_rows")).alias("null_rows"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
            ).alias("approx_distinct"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find string column values that occur in at least ``share`` of the rows, in one scan that shuffles only aggregates.

    The frequent-items sketch has an error below 10% of ``share``. The reporting threshold is 80%
    of ``share``, so there are no false negatives.
    """
    max_items_tracked = math.ceil(30 / share)
    top_k = math.ceil(2 / share)
    sketches_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    return (
        sketches_df.selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {top_k}))",
            "total_rows",
        )
        .toDF("column_name", "key_value", "approx_rows", "total_rows")
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= F.col("total_rows") * share * 0.8)
        )
    )


def estimate_active_deals(extracts_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate the distinct deals changed on each active day and in the trailing window ending on that day.

    One HLL sketch is built per day, and each window is a union of the daily sketches.
    """
    daily_df = extracts_df.groupBy(utc_date("valid_from").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("deal_id"), SKETCH_BITS).alias("deals")
    )
    windows_df = daily_df.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    estimates_df = windows_df.groupBy(
        F.date_add("day", "days_later").alias("activity_date")
    ).agg(
        F.max(F.when(F.col("days_later") == 0, F.hll_sketch_estimate("deals"))).alias(
            "active_deals"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("deals")).alias(
            f"active_deals_{window_days}d"
        ),
    )
    return estimates_df.where("active_deals is not null")


def raw_product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw products after a load: row count, distinct ids, null counts and latest load time."""
    return profile_raw_products(read_raw(spark, data_dir, "raw_products"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw tables: exact null counts and approximate distinct counts."""
    tables = ("raw_deals", "raw_products")
    return union_with_label(
        "table_name",
        {table: profile_columns(read_raw(spark, data_dir, table)) for table in tables},
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Detect hot keys: deals, companies and owners with a disproportionate share of the raw deal versions."""
    return find_heavy_hitters(
        read_raw(spark, data_dir, "raw_deals"), HOT_KEY_COLUMNS, share
    )


def approx_active_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active deals per day and over a trailing 30-day window."""
    return estimate_active_deals(
        get_timestamped_extracts(read_raw(spark, data_dir, "raw_deals"))
    )
