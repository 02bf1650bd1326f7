import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import neighbours
from martwright.llm.dimension_scan import (
    Vectors,
    split_column_blocks,
    scan_top_k,
    prune_candidates,
)
from martwright.llm.neighbours import build_index, nearest_neighbours, search
from martwright.llm.queries import embedding_neighbours
from martwright.llm.tables import read_table
from tests.support.rows import collect_by_key, make_df, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int = 10
) -> list[int]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids,
        key=lambda vec_id: (math.dist(vectors[query_id], vectors[vec_id]), vec_id),
    )[:k]


def recall(results, vectors: dict[int, list[float]], query_ids: range) -> float:
    """Assert that ranks and scores are exact, then return recall against a brute-force search."""
    rows = collect_sorted_tuples(results, "query_id", "rank", "vec_id", "score")
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in brute_force_neighbours(vectors, query_id)
    }
    return len(ground_truth & {(row[0], row[2]) for row in rows}) / len(ground_truth)


def as_vectors(matrix: np.ndarray, first_id: int = 0) -> Vectors:
    return Vectors(
        np.arange(len(matrix)) + first_id, matrix, split_column_blocks(matrix)
    )


def make_embeddings_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    )


def compute_recall(
    results, matrix: np.ndarray, query_ids: range, indexed: int | None = None
) -> float:
    """Return recall over the first ``indexed`` rows, for inputs too large for ``brute_force_neighbours``."""
    ground_truth = set()
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = math.inf
        ground_truth |= {
            (query_id, vec_id)
            for vec_id in distances[:indexed].argpartition(10)[:10].tolist()
        }
    return len(
        ground_truth & set(collect_sorted_tuples(results, "query_id", "vec_id"))
    ) / len(ground_truth)


def test_recall_on_sample(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    vectors = collect_by_key(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    assert (
        recall(
            embedding_neighbours(spark, data_dir), vectors, range(0, len(vectors), 100)
        )
        >= 0.9
    )


def test_reported_recall_matches_measured_recall_on_large_table(spark):
    # At this size there are as many centroids as calibration queries, so every such query could seed a centroid.
    points = np.random.default_rng(1).normal(size=(40_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    embeddings = make_embeddings_df(spark, points)

    index = build_index(embeddings)
    results = search(index, embeddings.where("vec_id % 100 = 0"))
    assert index.recall >= 0.99
    assert compute_recall(results, points, range(0, 40_000, 100)) == pytest.approx(
        index.recall, abs=0.01
    )


def test_out_of_distribution_queries_probe_enough_lists(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 32))[rng.integers(60, size=4_000)] + rng.normal(
        0, 0.05, (4_000, 32)
    )
    points = np.vstack([points, rng.normal(size=(50, 32))])
    embeddings = make_embeddings_df(spark, points)

    results = nearest_neighbours(
        embeddings.where("vec_id < 4000"), embeddings.where("vec_id >= 4000")
    )
    assert compute_recall(results, points, range(4_000, 4_050), indexed=4_000) >= 0.99


def test_clustered_data_needs_few_probes_and_oversized_list_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SEGMENT_ROWS", 100)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 10)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 40))[rng.integers(30, size=1_200)] + rng.normal(
        0, 0.05, (1_200, 40)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_df(spark, vectors.items(), SCHEMA)

    index = build_index(embeddings)
    assert index.recall >= 0.99 and index.probes < len(index.list_sizes) / 4
    segment_sizes = [
        size for (size,) in index.segments.select(F.octet_length("ids") / 8).collect()
    ]
    assert sum(segment_sizes) == 1_200 and max(segment_sizes) < 200
    results = search(index, embeddings.where("vec_id % 10 = 0")).cache()
    assert recall(results, vectors, range(0, 1_200, 10)) >= 0.95
    assert collect_sorted_tuples(results.where("query_id = 0"), "rank", "vec_id") == [
        (rank, 3 * rank) for rank in range(1, 11)
    ]


def test_search_probes_more_lists_until_it_has_k_candidates(spark):
    embeddings = make_df(
        spark,
        enumerate(np.random.default_rng(1).normal(size=(400, 8)).tolist()),
        SCHEMA,
    )
    results = search(
        replace(build_index(embeddings), probes=1), embeddings.where("vec_id < 5"), k=60
    )
    assert (
        collect_sorted_tuples(results.groupBy("query_id").count(), "count")
        == [(60,)] * 5
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (4, [3e38, 0.0]),
        (4, [3e38, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    embeddings = make_df(spark, rows, SCHEMA).withColumns(
        {"list": F.lit("x"), "score": F.lit("x")}
    )
    results = nearest_neighbours(
        embeddings,
        embeddings.where("vec_id = 0 or vec_id >= 10").union(
            embeddings.where("vec_id = 0")
        ),
    )
    assert collect_sorted_tuples(results, *results.columns) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 3e38),
        (0, 4, 4, 3e38),
    ]


@pytest.mark.parametrize(("indexed", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_when_no_neighbours_exist(spark, indexed, asked):
    embeddings = make_df(spark, [(1, [1.0])], SCHEMA)
    results = nearest_neighbours(embeddings.limit(indexed), embeddings.limit(asked))
    assert results.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert results.count() == 0


def test_prunes_candidate_by_first_block_distance_estimate():
    # Both candidates are at distance 0.9, but the first-block estimate for the second is twice that.
    candidates = as_vectors(np.array([[0.9 / 8] * 64, [0.9 / 4] * 16 + [0] * 48]))
    _, rows = prune_candidates(
        as_vectors(np.zeros((1, 64))),
        np.array([1.0]),
        candidates,
        np.array([0, 0]),
        np.array([0, 1]),
    )
    assert rows.tolist() == [0]


def test_top_k_scan_closely_matches_exact_search():
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(200, 96))
    candidates = rng.normal(size=(600, 96))
    results = scan_top_k(
        as_vectors(queries, 1_000), np.full(200, math.inf), as_vectors(candidates), k=5
    )
    ground_truth = np.linalg.norm(queries[:, None] - candidates, axis=2).argsort(
        axis=1
    )[:, :5]
    assert (results.vec_id.reshape(200, 5) == ground_truth).mean() > 0.99
