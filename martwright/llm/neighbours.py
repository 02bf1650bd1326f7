"""Approximate Euclidean nearest neighbours using an inverted file (IVF) index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid and stored, randomly rotated, in column blocks.
A query probes enough of its nearest lists to reach the calibrated recall, and ``dimension_scan`` scans each one.
Lists are split into segments and their queries into groups, so the work per task is bounded regardless of skew, and
neither vectors nor queries are broadcast.

Vector tables need ``vec_id`` and ``embedding`` columns; other columns are ignored. A row is skipped if its id is
null, or its vector is null, empty, all zeros, has a null or non-finite component, or differs from the most common
dimension of the indexed vectors. Duplicate rows are indexed and returned once per occurrence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.dimension_scan import Vectors, split_column_blocks, scan_top_k
from martwright.llm.sampling import bounded_sample
from martwright.llm.tasks import long_array, broadcast_model
from martwright.workspace import materialize

# Centroids are fitted on at most this many values (32 MB), with at most one centroid per 16 sampled vectors.
MAX_SAMPLE_VALUES = 4_000_000
SAMPLES_PER_LIST = 16
KMEANS_ITERATIONS = 8
# Recall is measured for this many sampled queries, by brute force over all rows.
CALIBRATION_QUERIES = 200
# A task compares a segment of about this many vectors with a group of about this many queries.
SEGMENT_ROWS = 2_048
GROUP_QUERIES = 4_096

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer: a rotation about the data's mean, and the list centroids in the rotated space."""

    centre: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.rotation

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return _nearest_indices(self.rotate(vectors), self.centroids, count)


@dataclass(frozen=True)
class VectorIndex:
    """The materialized ``segments``, the list sizes, and the ``recall`` measured with ``probes`` lists per query."""

    quantizer: Quantizer
    segments: DataFrame
    list_sizes: list[int]
    probes: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, target_recall: float = 0.99
) -> DataFrame:
    """Index ``vectors`` and ``search`` them for ``queries``. If either has no valid rows, the result is empty."""
    index = build_index(vectors, k, target_recall, queries=queries)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    return search(index, queries, k)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.99,
    max_sample_values: int = MAX_SAMPLE_VALUES,
    queries: DataFrame | None = None,
) -> VectorIndex | None:
    """Index all valid rows, or return None if there are none. The centroids are fitted on a sample.

    The probe count is calibrated on a sample of ``queries``, or of ``vectors`` if no valid query is given. Those rows
    are held out of the fit: a centroid initialized at a vector attracts its neighbours, which overestimates recall.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    dimensions, num_vectors = most_common
    valid_df = valid_df.where(F.size("embedding") == dimensions)
    held_out = _sample_calibration_queries(
        vectors if queries is None else queries, dimensions
    )
    if not len(held_out):
        held_out = _sample_calibration_queries(vectors, dimensions)
    sample = bounded_sample(
        valid_df, "vec_id", num_vectors, max(max_sample_values // dimensions, 1)
    ).toArrow()
    sample = sample.filter(~np.isin(sample["vec_id"], held_out["query_id"]))
    if not len(sample):
        sample = valid_df.limit(1).toArrow()
    num_lists = max(1, min(math.isqrt(num_vectors), len(sample) // SAMPLES_PER_LIST))
    quantizer = _fit_quantizer(_to_matrix(sample["embedding"]), num_lists)

    assigned_df = _with_nearest_list(valid_df, quantizer)
    list_sizes = _count_rows_per_list(assigned_df, num_lists)
    segment_id = F.pmod(
        F.hash("vec_id"), F.greatest(_num_splits(list_sizes, SEGMENT_ROWS), F.lit(1))
    )
    segments_df = materialize(
        _build_segments(assigned_df.withColumn("segment", segment_id), quantizer)
    )
    recalls = _recall_by_probes(segments_df, quantizer, held_out, k)
    num_probes = min(int(np.searchsorted(recalls, target_recall)) + 1, num_lists)
    return VectorIndex(
        quantizer, segments_df, list_sizes, num_probes, float(recalls[num_probes - 1])
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` matches for each query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the double-precision distance between the original vectors, with ties broken by the smaller id. A
    query never matches its own id, and queries are deduplicated by id, keeping the lexicographically smallest vector.
    The nearest eighth of the probed lists is scanned first to give the remaining lists a tight search radius.
    """
    prepared_df = _prepare_queries(queries, len(index.quantizer.centre))
    routed_df = materialize(_with_probed_lists(prepared_df, index, k))
    initial_probes = math.ceil(index.probes / 8)

    unbounded_df = routed_df.withColumn("radius", F.lit(math.inf))
    initial_df = materialize(
        _select_top_k(
            _probe_lists(index, unbounded_df, F.slice("lists", 1, initial_probes), k), k
        )
    )
    radii_df = initial_df.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("radius")
    )
    bounded_df = routed_df.join(radii_df, "query_id", "left").fillna(
        {"radius": math.inf}
    )
    remaining_df = _probe_lists(
        index, bounded_df, F.slice("lists", initial_probes + 1, F.size("lists")), k
    )
    return _select_top_k(initial_df.drop("rank").unionByName(remaining_df), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _prepare_queries(queries: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(queries).where(F.size("embedding") == dimensions)
    return valid_df.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_calibration_queries(queries: DataFrame, dimensions: int) -> pa.Table:
    prepared_df = _prepare_queries(queries, dimensions)
    return bounded_sample(
        prepared_df, "query_id", prepared_df.count(), CALIBRATION_QUERIES
    ).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array([vectors])
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def _nearest_indices(
    points: np.ndarray, candidates: np.ndarray, count: int, batch_size: int = 512
) -> np.ndarray:
    """Return the indices of the ``count`` nearest candidates for each point, nearest first."""
    squared_norms = np.square(candidates).sum(axis=1)
    results = []
    for start in range(0, len(points), batch_size):
        scores = squared_norms - 2 * points[start : start + batch_size] @ candidates.T
        order = (
            scores.argmin(axis=1, keepdims=True)
            if count == 1
            else scores.argsort(axis=1, kind="stable")
        )
        results.append(order[:, :count].astype(np.int32))
    return np.vstack(results)


def _fit_quantizer(sample: np.ndarray, num_lists: int) -> Quantizer:
    """Fit centroids with Lloyd's k-means, initialized from the first rows of a randomly ordered sample."""
    centre = sample.mean(axis=0)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(centre), len(centre)))
    )
    points = (sample - centre) @ rotation
    centroids = points[:num_lists].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_indices(points, centroids, 1)[:, 0]
        cluster_sizes = np.bincount(assignments, minlength=num_lists)[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, column, num_lists) for column in points.T]
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return Quantizer(centre, rotation, centroids)


def _with_nearest_list(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    quantizer_bc = broadcast_model(vectors.sparkSession, quantizer)

    @F.arrow_udf("int")
    def find_nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            quantizer_bc.value.nearest_lists(_to_matrix(embeddings), 1).ravel()
        )

    return vectors.withColumn("list", find_nearest_list("embedding"))


def _with_probed_lists(queries: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Add each query's nearest ``lists``: ``index.probes`` of them, or more if needed to exceed ``k`` vectors."""
    quantizer_bc = broadcast_model(queries.sparkSession, index.quantizer)
    sizes = np.array(index.list_sizes)
    num_probes = index.probes
    # Any k + 1 non-empty lists contain enough vectors.
    max_probes = max(num_probes, k + 1 + index.list_sizes.count(0))

    @F.arrow_udf("array<int>")
    def select_lists_to_probe(embeddings: pa.Array) -> pa.Array:
        list_ids = quantizer_bc.value.nearest_lists(_to_matrix(embeddings), max_probes)
        counts = np.array(
            [
                max(num_probes, np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1)
                for order in list_ids
            ]
        )
        is_probed = np.arange(list_ids.shape[1]) < counts[:, None]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_probed.sum(axis=1)), list_ids[is_probed]
        )

    return queries.withColumn("lists", select_lists_to_probe("embedding"))


def _count_rows_per_list(df: DataFrame, num_lists: int) -> list[int]:
    counts = dict(df.groupBy("list").count().collect())
    return [counts.get(list_id, 0) for list_id in range(num_lists)]


def _num_splits(rows_per_list: list[int], rows_per_split: int) -> Column:
    """Return the number of splits for each row's list."""
    return long_array(
        math.ceil(num_rows / rows_per_split) for num_rows in rows_per_list
    )[F.col("list")]


def _explode_split_ids(split_count: Column) -> Column:
    return F.explode(F.when(split_count > 0, F.sequence(F.lit(0), split_count - 1)))


def _build_segments(assigned_df: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Build one row per segment with its serialized ids, original vectors and rotated column blocks."""
    quantizer_bc = broadcast_model(assigned_df.sparkSession, quantizer)

    def pack_segment(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        originals = _to_matrix(rows["embedding"])
        return pa.table(
            {
                "list": rows["list"][:1],
                "segment": rows["segment"][:1],
                "ids": [rows["vec_id"].to_numpy().tobytes()],
                "originals": [_downcast_if_lossless(originals).tobytes()],
                "blocks": [
                    [
                        block.tobytes()
                        for block in split_column_blocks(
                            quantizer_bc.value.rotate(originals)
                        )
                    ]
                ],
            }
        )

    schema = (
        "list int, segment long, ids binary, originals binary, blocks array<binary>"
    )
    return assigned_df.groupBy("list", "segment").applyInArrow(pack_segment, schema)


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast to float32 if no precision is lost."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _unpack_segment(segment: dict) -> Vectors:
    ids = np.frombuffer(segment["ids"], np.int64)
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1)
        for block in segment["blocks"]
    ]
    itemsize = len(segment["originals"]) // sum(block.size for block in blocks)
    originals = np.frombuffer(segment["originals"], f"f{itemsize}").reshape(
        len(ids), -1
    )
    return Vectors(ids, originals.astype(float), blocks)


def _recall_by_probes(
    segments_df: DataFrame, quantizer: Quantizer, sample: pa.Table, k: int
) -> np.ndarray:
    """Return the sample's recall@k when probing the nearest list, the two nearest lists, and so on."""
    ids = sample["query_id"].to_numpy()
    vectors = _to_matrix(sample["embedding"])
    points = quantizer.rotate(vectors)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            stored = _unpack_segment(segment)
            nearest = _nearest_indices(
                points, np.hstack(stored.blocks, dtype=float), k + 1
            )
            query_idx, rank_idx = np.nonzero(stored.ids[nearest] != ids[:, None])
            row = nearest[query_idx, rank_idx]
            score = np.linalg.norm(vectors[query_idx] - stored.originals[row], axis=1)
            list_ids = np.full(len(row), segment["list"])
            yield pa.record_batch(
                {
                    "query_id": query_idx,
                    "vec_id": stored.ids[row],
                    "score": score,
                    "list": list_ids,
                }
            )

    candidates_df = segments_df.mapInArrow(
        search_brute_force, "query_id long, vec_id long, score double, list long"
    )
    ground_truth = _select_top_k(candidates_df, k).toArrow()
    num_lists = len(quantizer.centroids)
    list_ranks = quantizer.nearest_lists(vectors, num_lists).argsort(axis=1)
    ranks = list_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()
    ]
    return (
        np.cumsum(np.bincount(ranks, minlength=num_lists)) / len(ranks)
        if len(ranks)
        else np.ones(num_lists)
    )


def _probe_lists(
    index: VectorIndex, queries: DataFrame, list_ids: Column, k: int
) -> DataFrame:
    """Cogroup each segment of a list with each group of that list's queries, and scan it for matches."""
    quantizer_bc = broadcast_model(queries.sparkSession, index.quantizer)
    probes_df = queries.select(
        "query_id", "embedding", "radius", F.explode(list_ids).alias("list")
    )
    num_segments = _num_splits(index.list_sizes, SEGMENT_ROWS)
    num_groups = _num_splits(
        _count_rows_per_list(probes_df, len(index.list_sizes)), GROUP_QUERIES
    )
    query_groups_df = probes_df.withColumn(
        "segment", _explode_split_ids(num_segments)
    ).withColumn("group", F.pmod(F.hash("query_id"), num_groups))
    segments_df = index.segments.withColumn("group", _explode_split_ids(num_groups))

    def scan_segment(group: pa.Table, segment: pa.Table) -> pa.Table:
        if not (len(group) and len(segment)):
            return _MATCH_SCHEMA.empty_table()
        originals = _to_matrix(group["embedding"])
        query_vectors = Vectors(
            group["query_id"].to_numpy(),
            originals,
            split_column_blocks(quantizer_bc.value.rotate(originals)),
        )
        matches = scan_top_k(
            query_vectors,
            group["radius"].to_numpy(),
            _unpack_segment(segment.to_pylist()[0]),
            k,
        )
        return pa.table(
            [query_vectors.ids[matches.query], matches.vec_id, matches.distance],
            schema=_MATCH_SCHEMA,
        )

    keys = ["list", "segment", "group"]
    cogrouped = query_groups_df.groupBy(keys).cogroup(segments_df.groupBy(keys))
    return cogrouped.applyInArrow(
        scan_segment, "query_id long, vec_id long, score double"
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), *matches.columns[1:]).where(
        F.col("rank") <= k
    )
