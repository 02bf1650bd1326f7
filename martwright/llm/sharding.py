"""Shard documents with a k-d tree over their metadata, producing evenly sized, homogeneous shards.

The tree is built one level at a time. Each node that covers multiple shards is split along its widest dimension
at the weighted median of its rows (or the matching quantile, for an odd number of shards). All medians of a level
are computed together by iterative histogram refinement, so no rows are sorted or shuffled to build the tree.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martwright.llm.tasks import long_array
from martwright.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    skew_aware_lookup,
)
from martwright.operators.windows import Rank, with_windows
from martwright.workspace import (
    materialize,
    materialize_narrow,
    materialize_result,
    short_lived_results,
)

# Per-record overhead in bytes, in addition to the text.
RECORD_OVERHEAD = 16
# Allowed deviation of a split point from the median, as a fraction of the shard size.
TOLERANCE = 0.005
# Duplicate texts may be split up only if their total size exceeds this fraction of a shard and the largest document.
MAX_GROUP_SHARE = 0.02
HISTOGRAM_BINS = 1024
# Approximate number of rows per block when assigning slots.
BLOCK_ROWS = 100_000

# The sort key for each dimension packs the coordinate, the text hash and the id hash, in that order.
_COORDINATE_BITS = 20
_TEXT_BITS = 24
_ID_BITS = 18
_TIE_BITS = _TEXT_BITS + _ID_BITS
_KEY_UPPER_BOUND = 1 << (_COORDINATE_BITS + _TIE_BITS)
# Columns that identify a document in a manifest.
_DOCUMENT_KEY = ["doc_id", "size", "text_crc32"]


@dataclass(frozen=True)
class _SplitSearch:
    """Search range for a split point: keys ``low`` to ``high`` of ``dimension``, ``wanted`` bytes past ``low``."""

    dimension: int
    low: int
    high: int
    wanted: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return a manifest of ``docs`` (doc_id, text): ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. ``size`` is the text's UTF-8 byte length
    plus ``RECORD_OVERHEAD``. ``dimensions`` are column names: numeric values are log-scaled, other values are
    hashed, and null is treated as a regular value. Slots number a shard's rows from 0, in pseudo-random order.

    Duplicate texts map to one point and share a shard, unless that would unbalance the shards. Null text is treated
    as empty, and a text larger than a shard is never split. Each duplicate row gets its own slot in the same shard.
    Other columns are ignored. Fewer documents than shards leaves some shards empty; no input gives an empty manifest.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive number of either shards or target_bytes"
        )
    return materialize_result(
        lambda: _build_manifest(docs, dimensions, shards, target_bytes)
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write ``docs`` to a new directory as Parquet, partitioned by shard and sorted by slot, per ``manifest``.

    Each row maps to exactly one slot, even with a null or duplicate id. Existing shard and slot columns are replaced.
    """
    payload = docs.drop("shard", "slot")
    rows = payload.select(*_document_key_columns(), F.struct(payload["*"]).alias("row"))
    slots = manifest.select(*_DOCUMENT_KEY, "shard", "slot")
    with short_lived_results():
        duplicate_keys = materialize_narrow(
            slots.groupBy(_DOCUMENT_KEY).count().where("count > 1").drop("count")
        )
        joined = join_null_safe(
            _number_duplicates(rows, duplicate_keys),
            _number_duplicates(slots, duplicate_keys),
            [*_DOCUMENT_KEY, "repeat"],
        )
        partitioned = joined.select("row.*", "shard", "slot").repartitionByRange(
            "shard", "slot"
        )
        partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _document_key_columns() -> list[Column]:
    size = F.octet_length(_text_bytes()).cast("long") + RECORD_OVERHEAD
    return [
        F.col("doc_id"),
        size.alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
    ]


def _number_duplicates(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add ``repeat``, a 1-based row number per document key. Only rows matching ``duplicate_keys`` are shuffled."""
    with_default = df.withColumn("repeat", F.lit(1).cast("long"))
    if duplicate_keys.isEmpty():
        return with_default
    duplicate_keys = broadcast_if_small(duplicate_keys)
    duplicates = join_null_safe(
        df, duplicate_keys, _DOCUMENT_KEY, "left_semi"
    ).withColumn("seen", F.monotonically_increasing_id())
    numbered = with_windows(duplicates, _DOCUMENT_KEY, ["seen"], repeat=Rank()).drop(
        "seen"
    )
    return join_null_safe(
        with_default, duplicate_keys, _DOCUMENT_KEY, "left_anti"
    ).unionByName(numbered)


def _build_manifest(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None,
    target_bytes: int | None,
) -> DataFrame:
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    doc_stats = materialize(_compute_document_stats(docs, dict(zip(axes, dimensions))))
    range_aggs = (F.array(F.min(axis), F.max(axis)).alias(axis) for axis in axes)
    size_aggs = (
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    )
    corpus_stats = doc_stats.agg(*size_aggs, *range_aggs).first()
    if not corpus_stats.rows:
        return _with_slots(doc_stats.withColumn("shard", F.lit(0)), blocks=1)

    shards = shards or math.ceil(corpus_stats.bytes / target_bytes)
    shard_bytes = corpus_stats.bytes / shards
    max_group_bytes = max(MAX_GROUP_SHARE * shard_bytes, corpus_stats.largest)
    points = materialize(
        _with_axis_keys(
            doc_stats, {axis: corpus_stats[axis] for axis in axes}, max_group_bytes
        )
    )

    # A node's id is its first shard id, and ``shard_counts`` maps each node to the number of shards it covers.
    points, shard_counts = points.withColumn("shard", F.lit(0)), {0: shards}
    while shard_counts := {
        node: count for node, count in shard_counts.items() if count > 1
    }:
        points = materialize(
            _split_nodes(points, shard_counts, shards, axes, TOLERANCE * shard_bytes)
        )
        shard_counts = {
            child: child_count
            for node, count in shard_counts.items()
            for child, child_count in (
                (node, count // 2),
                (node + count // 2, count - count // 2),
            )
        }
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _with_slots(
        points,
        blocks=math.ceil(
            max(corpus_stats.rows / BLOCK_ROWS, 16 * num_partitions) / shards
        ),
    )


def _compute_document_stats(docs: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Compute each document's key, text hash and coordinates. This is the only scan of the text column."""

    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.xxhash64(name).cast("double")
        value = F.col(name).cast("double")
        return F.when(
            F.abs(value) < math.inf, F.signum(value) * F.log1p(F.abs(value))
        ).otherwise(0.0)

    return docs.select(
        *_document_key_columns(),
        F.xxhash64(_text_bytes()).alias("text_hash"),
        *(to_coordinate(name).alias(axis) for axis, name in dimensions.items()),
    )


def _with_axis_keys(
    doc_stats: DataFrame, ranges: dict[str, list[float]], max_group_bytes: float
) -> DataFrame:
    """Add a sort key for each axis. Duplicate texts use the minimum coordinates of their group."""
    min_coordinates = (F.min(axis).alias(axis) for axis in ranges)
    groups = doc_stats.groupBy("text_hash").agg(
        F.sum("size").alias("group_size"), *min_coordinates
    )
    id_salt = F.when(
        F.col("group_size") > max_group_bytes,
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS)),
    )
    tiebreaker = F.shiftleft(
        F.pmod("text_hash", F.lit(1 << _TEXT_BITS)), _ID_BITS
    ) + id_salt.otherwise(0)

    def build_key(axis: str, low: float, high: float) -> Column:
        coordinate = F.floor(
            (F.col(axis) - low) / ((high - low) or 1.0) * ((1 << _COORDINATE_BITS) - 1)
        )
        return (F.shiftleft(coordinate, _TIE_BITS) + tiebreaker).alias(axis)

    joined = skew_aware_lookup(doc_stats.drop(*ranges), groups, ["text_hash"])
    return joined.select(
        "doc_id",
        "size",
        "text_crc32",
        *(build_key(axis, *bounds) for axis, bounds in ranges.items()),
    )


def _split_nodes(
    points: DataFrame,
    shard_counts: dict[int, int],
    shards: int,
    axes: list[str],
    tolerance_bytes: float,
) -> DataFrame:
    """Split each node, reassigning rows at or above its split point to its right child."""

    def lookup_by_node(values: dict[int, int], default: int = 0) -> Column:
        return long_array(values.get(node, default) for node in range(shards))[
            F.col("shard")
        ]

    searches = _find_widest_dimensions(points, shard_counts, axes)
    key = F.array(*axes)[
        lookup_by_node(
            {node: search.dimension for node, search in searches.items()}
        ).cast("int")
    ]
    split_points = {}
    while searches:
        low = lookup_by_node(
            {node: search.low for node, search in searches.items()}, _KEY_UPPER_BOUND
        )
        high = lookup_by_node({node: search.high for node, search in searches.items()})
        target_offset = lookup_by_node(
            {node: search.wanted for node, search in searches.items()}
        )
        for median_bin in _find_median_bins(
            points, key, low, high, target_offset
        ).collect():
            search = searches.pop(median_bin.shard)
            deficit = search.wanted - median_bin.before
            excess = median_bin.before + median_bin.bytes - search.wanted
            if (
                median_bin.low == median_bin.high
                or min(deficit, excess) <= tolerance_bytes
            ):
                split_points[median_bin.shard] = (
                    median_bin.low if deficit <= excess else median_bin.high + 1
                )
            else:
                searches[median_bin.shard] = replace(
                    search, low=median_bin.low, high=median_bin.high, wanted=deficit
                )

    child_offset = lookup_by_node(
        {node: count // 2 for node, count in shard_counts.items()}
    )
    new_shard = F.col("shard") + F.when(
        key >= lookup_by_node(split_points, _KEY_UPPER_BOUND), child_offset
    ).otherwise(0)
    return points.withColumn("shard", new_shard.cast("int"))


def _find_widest_dimensions(
    points: DataFrame, shard_counts: dict[int, int], axes: list[str]
) -> dict[int, _SplitSearch]:
    node_stats = points.groupBy("shard").agg(
        F.sum("size"), F.array(*map(F.min, axes)), F.array(*map(F.max, axes))
    )
    searches = {}
    for node, size, lows, highs in node_stats.collect():
        if shard_count := shard_counts.get(node):
            widths = [high - low for low, high in zip(lows, highs)]
            widest = widths.index(max(widths))
            searches[node] = _SplitSearch(
                widest,
                lows[widest],
                highs[widest],
                size * (shard_count // 2) // shard_count,
            )
    return searches


def _find_median_bins(
    points: DataFrame, key: Column, low: Column, high: Column, target_offset: Column
) -> DataFrame:
    """Bin keys from ``low`` to ``high`` and return each node's bin where cumulative size crosses ``target_offset``."""
    histogram = (
        points.where(key.between(low, high))
        .groupBy(
            "shard",
            F.floor((key - low) / (high - low + 1) * HISTOGRAM_BINS).alias("bin"),
        )
        .agg(
            F.sum("size").alias("bytes"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
    )
    bin_offset = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - F.col("bytes")
    return histogram.withColumn("before", bin_offset).where(
        (target_offset - F.col("before")).between(0, F.col("bytes") - 1)
    )


def _with_slots(df: DataFrame, blocks: int) -> DataFrame:
    """Number each shard's rows in hash order, using ``blocks`` hash ranges so no task processes a whole shard."""
    row_hash = F.xxhash64("doc_id", "text_crc32")
    df = df.withColumn("block", F.floor(row_hash / 2.0**64 * blocks))
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("count")
    offsets = (
        df.groupBy("shard", "block")
        .count()
        .select("shard", "block", rows_before.alias("first_slot"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy(row_hash, "doc_id")
    )
    slot = F.col("first_slot") + rank - 1
    return df.join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )
