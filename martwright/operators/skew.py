"""Detect hot keys: keys with too many rows for a single task.

Detection is based on a sample. The sample only determines how a key's rows are routed through a job: every
row is processed either way, and results never depend on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One row in ROWS_PER_SAMPLE is sampled. A key is hot if it appears in the sample at least MIN_HITS times.
ROWS_PER_SAMPLE = 2_000
MIN_HITS = 12
# Any key ranked below this limit accounts for less than 0.01% of the rows.
MAX_CROWDED_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot keys and their ``weight``: their row volume as an equivalent number of regular keys.

    ``values`` holds the hot keys' distinct values for each string, int or bigint key column. All fields are
    constants, so a retried task routes its rows deterministically.
    """

    key_hashes: tuple[int, ...]
    weight: int
    values: tuple[frozenset | None, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.key_hashes)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate for rows whose ``keys`` match a hot key. It never evaluates to null."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.key_hashes)
        is_hot_key = F.expr(f"xxhash64({', '.join(keys)}) in ({hash_literals})")
        # Unlike the hash predicate, value predicates are pushed down to Parquet and enable data skipping.
        for key, values in zip(keys, self.values):
            if values is not None:
                matches_value = F.isnotnull(key) & F.col(key).isin(
                    sorted(values - {None})
                )
                is_hot_key = (
                    matches_value | F.isnull(key) if None in values else matches_value
                ) & is_hot_key
        return is_hot_key


def find_crowd(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``rows`` to find up to ``MAX_CROWDED_KEYS`` hot keys. The input should be read directly from storage."""
    pushdown_keys = [
        key
        for key, dtype in rows.select(*keys).dtypes
        if dtype in ("string", "int", "bigint")
    ]
    top_keys = (
        rows.sample(1 / ROWS_PER_SAMPLE, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_hash"), *pushdown_keys)
        .agg(F.count("*").alias("_hits"))
        .where(F.col("_hits") >= MIN_HITS)
        .orderBy(F.desc("_hits"))
        .limit(MAX_CROWDED_KEYS)
        .collect()
    )
    values = tuple(
        frozenset(row[key] for row in top_keys) if key in pushdown_keys else None
        for key in keys
    )
    return HotKeys(
        tuple(row["_hash"] for row in top_keys),
        sum(row["_hits"] for row in top_keys) // MIN_HITS,
        values,
    )
