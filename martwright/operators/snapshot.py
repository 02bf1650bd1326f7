"""A type 2 slowly changing dimension (SCD2), based on the source's update timestamp."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.tables import Table
from martwright.workspace import materialize, short_lived_results

# History is partitioned by the table version that closed each row; current rows are in partition 0.
_CLOSED_IN = "closed_in_version"
_CURRENT = 0

# Broadcast threshold for keys that may change. The size estimate includes each key's timestamps and hash table entry.
MAX_BROADCAST_BYTES = 32 * 2**20
_NON_KEY_BYTES = 64

# Applies an optional broadcast hint to a DataFrame of join keys.
_JoinStrategy = Callable[[DataFrame], DataFrame]


class Snapshot:
    """SCD2 history of a source, where each version of a key is valid from ``valid_from`` until ``valid_to``.

    Each run expects the full source, with one row per non-null key and a non-null update timestamp. It
    overwrites the current rows and appends newly closed rows; previously closed rows are never rewritten.
    Change detection uses only keys and timestamps. Other columns are shuffled only if the keys that may
    change exceed the broadcast threshold.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, updated_at: str):
        self.table = Table(spark, path, partition_by=_CLOSED_IN)
        self.key = key
        self.updated_at = updated_at

    def read(self) -> DataFrame:
        """Return all row versions as of the latest completed run."""
        return self.table.read().drop(_CLOSED_IN)

    def has_passed(self, run_at: datetime) -> bool:
        """Return whether a snapshot has already been taken for ``run_at`` or a later time."""
        return self.table.exists() and run_at <= datetime.fromisoformat(
            self.table.latest().tag
        )

    def take(self, source: DataFrame, run_at: datetime) -> None:
        """Insert versions for new, reappearing and changed keys, and close superseded or deleted versions.

        The run is skipped unless it is later than the last snapshot, because a stale source would close
        every key added since. ``source`` is read twice, so it should come from storage.
        """
        if self.has_passed(run_at):
            return
        tag = run_at.isoformat()
        if not self.table.exists():
            self.table.replace(
                self._opened(source).withColumn(_CLOSED_IN, F.lit(_CURRENT)), tag
            )
            return

        closed_in_version = F.when(F.col("valid_to").isNull(), _CURRENT).otherwise(
            self.table.latest().version + 1
        )
        history = self.table.read()
        is_unchanged = (
            F.col("source_updated_at") <= F.col("previous_valid_from")
        ).eqNullSafe(True)
        with short_lived_results():
            candidates = materialize(self._times(source, history).where(~is_unchanged))
            size = candidates.agg(
                F.sum(F.octet_length(F.col(self.key).cast("string")) + _NON_KEY_BYTES)
            ).first()[0]
            join_hint = (
                F.broadcast if (size or 0) <= MAX_BROADCAST_BYTES else _no_broadcast
            )
            changes = self._classify(candidates, history, join_hint)
            versions = self._versions(source, history, changes, run_at, join_hint)
            self.table.replace_partitions(
                versions.withColumn(_CLOSED_IN, closed_in_version),
                emptied=[_CURRENT],
                tag=tag,
            )

    def pending_changes(self, source: DataFrame) -> DataFrame:
        """Preview the changes ``take`` would apply to each key that is in the source or has a current version.

        ``change_type`` is 'new', 'changed', 'unchanged' or 'vanished'. A key with only closed versions is
        'returned', or 'still_closed' if the history already contains the source's version.
        """
        if self.table.exists():
            history = self.table.read()
        else:
            history = (
                self._opened(source).limit(0).withColumn(_CLOSED_IN, F.lit(_CURRENT))
            )
        return self._classify(self._times(source, history), history, _no_broadcast)

    def _opened(self, source: DataFrame) -> DataFrame:
        updated_at = F.col(self.updated_at)
        return source.withColumns(
            {
                "scd_id": F.md5(F.concat_ws("|", self.key, F.unix_micros(updated_at))),
                "scd_updated_at": updated_at,
                "valid_from": updated_at,
                "valid_to": F.lit(None).cast("timestamp_ltz"),
            }
        )

    def _times(self, source: DataFrame, history: DataFrame) -> DataFrame:
        """Return each key's ``source_updated_at`` and the ``previous_valid_from`` of its current version."""
        incoming = source.select(
            self.key, F.col(self.updated_at).alias("source_updated_at")
        )
        current = history.where(_is_current()).select(
            self.key, F.col("valid_from").alias("previous_valid_from")
        )
        return incoming.join(current, self.key, "full")

    def _classify(
        self, times: DataFrame, history: DataFrame, join_hint: _JoinStrategy
    ) -> DataFrame:
        """Add the ``change_type`` column. ``is_repeat`` is null for keys with no closed versions."""
        closed = (
            history.where(~_is_current())
            .select(self.key, "valid_from")
            .join(join_hint(times), self.key)
        )
        repeat_flags = closed.groupBy(self.key).agg(
            F.expr("bool_or(valid_from = source_updated_at) as is_repeat")
        )
        change_type = F.expr("""case
                when source_updated_at is null then 'vanished'
                when previous_valid_from is null and is_repeat is null then 'new'
                when previous_valid_from is null and is_repeat then 'still_closed'
                when previous_valid_from is null then 'returned'
                when source_updated_at <= previous_valid_from or is_repeat then 'unchanged'
                else 'changed'
            end""")
        return times.join(join_hint(repeat_flags), self.key, "left").select(
            self.key,
            change_type.alias("change_type"),
            "previous_valid_from",
            "source_updated_at",
        )

    def _versions(
        self,
        source: DataFrame,
        history: DataFrame,
        changes: DataFrame,
        run_at: datetime,
        join_hint: _JoinStrategy,
    ) -> DataFrame:
        """Return the existing current versions, closed for changed or deleted keys, plus the new versions."""
        change_type = F.col("change_type")
        closed_at = F.coalesce("source_updated_at", F.lit(run_at)).alias("valid_to")
        to_close = changes.where(change_type.isin("changed", "vanished")).select(
            self.key, closed_at
        )
        to_insert = changes.where(
            change_type.isin("new", "returned", "changed")
        ).select(self.key)
        existing = (
            history.where(_is_current())
            .drop("valid_to", _CLOSED_IN)
            .join(join_hint(to_close), self.key, "left")
        )
        incoming = self._opened(source)
        return existing.unionByName(
            incoming.join(join_hint(to_insert), self.key, "left_semi")
        ).select(incoming.columns)


def _is_current() -> Column:
    return F.col(_CLOSED_IN) == _CURRENT


def _no_broadcast(keys: DataFrame) -> DataFrame:
    return keys
