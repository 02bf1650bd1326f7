"""Union similar results from multiple models, tables or runs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, adding each one's label as the first column. Missing columns are filled with null."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def pad_keys(df: DataFrame, key: str, values: Column) -> DataFrame:
    """Append a null-filled row for each key in the ``values`` array, so that aggregations include empty groups."""
    padding_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(values).alias(key)
    )
    return df.unionByName(padding_df, allowMissingColumns=True)


def literal_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame, such as a job report, from literals. ``createDataFrame`` would start Python workers."""
    structs = (F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )
