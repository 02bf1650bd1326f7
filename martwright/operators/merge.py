"""Upsert a batch into a table that stores the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import prefilter_by_batch_keys
from martwright.operators.latest import latest_per_key
from martwright.operators.stacking import union_with_label
from martwright.sources.tables import KeyedTable

# Below this size, shuffling the table's keys is faster than counting and broadcasting the batch.
LARGE_TABLE_BYTES = 256 * 2**20


def filter_newer_rows(
    table: KeyedTable, batch_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the batch's latest row per key by ``order``, unless an existing row is at least as recent.

    Existing rows are ranked in the same window that deduplicates the batch, so the batch is shuffled
    once. Only the table's key and order columns are read; its superseded rows never rank first.
    """
    if not table.exists():
        return latest_per_key(batch_df, table.keys, order)
    existing_df = table.read_all_writes().select(*table.keys, *order)
    if table.size() > LARGE_TABLE_BYTES:
        existing_df = prefilter_by_batch_keys(existing_df, batch_df, table.keys)
    combined_df = union_with_label("_is_stored", {False: batch_df, True: existing_df})
    return (
        latest_per_key(combined_df, table.keys, [*order, "_is_stored"])
        .where("not _is_stored")
        .drop("_is_stored")
    )


def upsert_latest(
    table: KeyedTable, batch_df: DataFrame, order: Sequence[str], tag: str | None = None
) -> None:
    """Upsert the batch rows selected by ``filter_newer_rows``. This operation is idempotent."""
    table.upsert(filter_newer_rows(table, batch_df, order), tag)


def describe_merge(
    table: KeyedTable, batch_df: DataFrame, compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the table's rows with their ``merge_action``. Call this right after merging ``batch_df``.

    The action is 'inserted', 'updated', 'ignored' (the batch row was not applied) or 'untouched' (the key was
    not in the batch). For updated rows, the ``replaced`` struct holds the keys and old ``compare_cols`` values.
    """
    upserted, existing, incoming = 1, 2, 3
    dfs_by_origin = {
        upserted: table.last_upsert(),
        existing: table.before_last_upsert(),
        incoming: batch_df.select(table.keys).distinct(),
    }
    key_window = Window.partitionBy(table.keys).orderBy("_origin")
    origin = F.col("_origin")
    next_origin = F.lead("_origin").over(key_window)
    action = (
        F.when(
            origin == upserted,
            F.when(next_origin == existing, "updated").otherwise("inserted"),
        )
        .when(next_origin == incoming, "ignored")
        .otherwise("untouched")
    )
    audit_cols = {
        "merge_action": action,
        "replaced": F.when(
            next_origin == existing,
            F.lead(F.struct(*table.keys, *compare_cols)).over(key_window),
        ),
        "_is_in_force": F.lag("_origin").over(key_window).isNull(),
    }
    return (
        union_with_label("_origin", dfs_by_origin)
        .withColumns(audit_cols)
        .where("_is_in_force")
        .drop("_origin", "_is_in_force")
    )
