"""Size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, key: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` by hashing ``key``, so the result is independent of partitioning.

    A pre-filter keeps roughly twice ``max_rows``, which bounds the input to the final sort and limit.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        df.where(normalized_hash <= 2 * max_rows / max(total_rows, 1))
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )
