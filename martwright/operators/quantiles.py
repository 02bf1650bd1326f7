"""Compute exact quantiles from a histogram, without collecting a group's values in one aggregation buffer.

Group the rows by their keys and the value, pass the counts through ``with_cumulative_counts``, and use
``percentile`` or ``median`` in a final aggregation by the keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.windows import RunningSum, PartitionSum, with_windows


def with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative and total counts to a histogram with one row per key and value. Nulls are not counted."""
    weighted_df = df.withColumn(
        "_weight", F.when(F.col(value_col).isNotNull(), F.col(count_col)).otherwise(0)
    )
    return with_windows(
        weighted_df,
        keys,
        [value_col],
        _up_to=RunningSum("_weight"),
        _of=PartitionSum("_weight"),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value whose cumulative percentage reaches ``percent``."""
    return F.min(
        F.when(F.col("_up_to") * 100 >= F.col("_of") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the median as a double, averaging the two middle values when the count is even."""
    upper_median = F.min(F.when(F.col("_up_to") * 2 > F.col("_of"), F.col(value_col)))
    return (percentile(value_col, 50).cast("double") + upper_median) / 2
