"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given sort order. Null keys are grouped together.

    Spark plans a filter on the first row number as a window group limit both before and after the shuffle. Each
    map task therefore emits one row per key, so even a key with a third of all rows does not overload a task.
    Unlike ``max_by`` over a struct, this also lets Spark prune unused columns.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``order`` columns descending with nulls last."""
    return first_per_key(df, keys, [F.desc_nulls_last(column) for column in order])
