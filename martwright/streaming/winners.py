"""Stateful deduplication and key lookups whose cost scales with micro-batch size rather than table size.

Spark's state store tracks the maximum ordering value per key, so deduplication reads no stored table.
Jobs that need the replaced rows fetch only those keys, using Parquet predicate pushdown.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.latest import latest_per_key
from martwright.operators.stacking import union_with_label
from martwright.sources.tables import KeyedTable

# Maximum number of keys in a pushdown filter. Larger key sets fall back to a full scan and a join.
MAX_NAMED_KEYS = 200
# A key filter skips whole Parquet pages, so a lookup reads about this many rows per key from each write.
PAGE_ROWS = 500


def with_previous_max(
    stream_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Union each batch with the maximum ``order`` of each of its keys, if that maximum came from an earlier batch.

    Requires update mode. State holds only the keys and order, and rows are partially aggregated before the shuffle.
    """
    batch_time = F.unix_micros(F.current_timestamp())
    # Break ties in favor of the earliest batch.
    candidates_df = stream_df.select(
        *keys, F.struct(*order, (-batch_time).alias("_earliness")).alias("_order")
    )
    max_df = candidates_df.groupBy(*keys).agg(F.max("_order").alias("_order"))
    previous_max_df = (
        max_df.where(F.col("_order._earliness") != -batch_time)
        .select(*keys, "_order.*")
        .drop("_earliness")
    )
    return union_with_label("_is_earlier", {False: stream_df, True: previous_max_df})


def get_new_max_rows(
    batch_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows of a ``with_previous_max`` batch that set a new maximum for their key. Nulls sort lowest.

    Evaluating the result advances the state, so a job must evaluate it once, even for a batch that it skips.
    """
    return (
        latest_per_key(batch_df, keys, [*order, "_is_earlier"])
        .where("not _is_earlier")
        .drop("_is_earlier")
    )


def build_pushdown_filter(
    wanted: DataFrame, condition: Callable[..., Column]
) -> Column:
    """Build a Parquet pushdown filter that keeps at least the rows matching ``condition`` for any row of ``wanted``."""

    def build_balanced_or(conditions: list[Column]) -> Column:
        mid = len(conditions) // 2
        return (
            build_balanced_or(conditions[:mid]) | build_balanced_or(conditions[mid:])
            if mid
            else conditions[0]
        )

    key_rows = wanted.limit(MAX_NAMED_KEYS + 1).collect()
    if len(key_rows) > MAX_NAMED_KEYS:
        return F.lit(True)
    return build_balanced_or([F.lit(False), *(condition(*row) for row in key_rows)])


class SortedTable(KeyedTable):
    """A keyed table whose files are sorted by key and use small Parquet pages.

    Writes are range-partitioned by key, which evaluates the input twice and shuffles it. Upserts that are
    ``presorted`` within each partition skip this step, so a key lookup reads a page from each of their files. The
    base and all compactions are still range-partitioned, so only the last ``max_upserts`` writes have that overhead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_upserts: int = 16,
        presorted: bool = False,
    ):
        super().__init__(spark, path, keys, max_upserts)
        self.presorted = presorted

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        if self.presorted and self.exists():
            super()._commit(df, tag, keep=lambda stored, written: stored)
        else:
            super().append(df, tag)

    def last_replaced(self) -> DataFrame:
        key = self.keys[0]
        return (
            super()
            .last_replaced()
            .where(
                build_pushdown_filter(
                    self.last_upsert().select(key), F.col(key).eqNullSafe
                )
            )
        )

    def _commit(
        self, df: DataFrame, tag: str | None, keep: Callable[..., Sequence[str]]
    ) -> None:
        super()._commit(
            df.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys),
            tag,
            keep,
        )

    def _write(self, df: DataFrame, name: str) -> list[str]:
        df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            f"{self.folder.path}/{name}"
        )
        return [name]
