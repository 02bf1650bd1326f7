"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import HotKeys, find_crowd

# At eight bytes per key hash, this limit keeps a broadcast within a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
# The equivalent row limit for a manually maintained lookup table.
MAX_BROADCAST_ROWS = 50_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(lookup_df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small lookup table of ids and labels. Larger tables fall back to a shuffle join."""
    return (
        F.broadcast(lookup_df)
        if lookup_df.count() <= (max_rows or MAX_BROADCAST_ROWS)
        else lookup_df
    )


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    crowd: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, without shuffling hot-key rows.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the same key, which
    is the usual case here. The lookup rows for hot keys are broadcast instead; there are at most
    ``MAX_CROWDED_KEYS`` of them. Pass the hot keys as ``crowd`` if they are known, or if ``df`` is costly to scan.
    """
    if crowd is None:
        crowd = find_crowd(df, keys)
    if not crowd:
        return join_null_safe(df, lookup_df, keys, how)

    is_hot_key = crowd.holds(keys)
    regular_df = join_null_safe(
        df.where(~is_hot_key), lookup_df.where(~is_hot_key), keys, how
    )
    hot_df = join_null_safe(
        df.where(is_hot_key), F.broadcast(lookup_df.where(is_hot_key)), keys, how
    )
    return regular_df.unionByName(hot_df)


def prefilter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter existing rows by the batch's key hashes to shrink a later shuffle. Matching rows are never dropped.

    Hash collisions may retain extra rows. Filtering is skipped for batches over ``MAX_BROADCAST_KEYS`` rows.
    """
    if batch_df.count() > MAX_BROADCAST_KEYS:
        return existing_df
    hashes_df = batch_df.select(F.xxhash64(*keys).alias("_key_hash")).distinct()
    return existing_df.join(
        F.broadcast(hashes_df), F.xxhash64(*keys) == F.col("_key_hash"), "left_semi"
    )
