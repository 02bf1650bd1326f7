"""Scan one segment of an inverted list for nearest neighbors, pruning candidates early on partial distances.

After a random rotation, the squared distance over the first d of D dimensions, scaled by D / d, estimates the full
squared distance. After each column block, a candidate is pruned if that estimate rejects the hypothesis that it lies
within the query's current radius (Gao and Long, "High-dimensional approximate nearest neighbor search", SIGMOD 2023).
"""

from typing import NamedTuple

import numpy as np

BLOCK_COLUMNS = 16
# Reject the hypothesis when the estimated distance exceeds radius * (1 + SIGNIFICANCE / sqrt(d)).
SIGNIFICANCE = 2.1
# Queries and candidates are compared in chunks of this size. Search radii are tightened after each chunk.
CHUNK_ROWS = 128
# Upper bound on the error from storing a rotated vector as float32, relative to its norm.
_ROUNDING_TOLERANCE = 1e-6
_FLOAT32_INFO = np.finfo(np.float32)


class Vectors(NamedTuple):
    """Original vectors, plus their rotated forms stored as contiguous column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]


class Matches(NamedTuple):
    """(Query index, candidate id) pairs with their Euclidean distances."""

    query: np.ndarray
    vec_id: np.ndarray
    distance: np.ndarray


def split_column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    """Split vectors into float32 column blocks. Clipping can only reduce distances, so no candidate is lost."""
    clipped = rotated.clip(_FLOAT32_INFO.min, _FLOAT32_INFO.max)
    starts = range(0, rotated.shape[1], BLOCK_COLUMNS)
    return [
        clipped[:, start : start + BLOCK_COLUMNS].astype(np.float32, order="C")
        for start in starts
    ]


def scan_top_k(
    queries: Vectors, radii: np.ndarray, candidates: Vectors, k: int
) -> Matches:
    """Return up to ``k`` nearest candidates within each query's radius, with exact distances, excluding its own id."""
    radii, results = radii.copy(), []
    for query_chunk in _chunk_indices(len(queries.ids)):
        top_k = Matches(np.empty(0, int), np.empty(0, np.int64), np.empty(0))
        for candidate_chunk in _chunk_indices(len(candidates.ids)):
            query_pos, candidate_pos = np.nonzero(
                queries.ids[query_chunk, None] != candidates.ids[candidate_chunk]
            )
            query_idx, candidate_idx = prune_candidates(
                queries,
                radii,
                candidates,
                query_chunk[query_pos],
                candidate_chunk[candidate_pos],
            )
            distance = np.sqrt(
                np.square(
                    queries.originals[query_idx] - candidates.originals[candidate_idx]
                ).sum(axis=1)
            )
            top_k, rank = _rank_matches(
                _concat_matches(
                    [top_k, Matches(query_idx, candidates.ids[candidate_idx], distance)]
                )
            )
            np.minimum.at(radii, top_k.query[rank == k], top_k.distance[rank == k])
            top_k = Matches(*(column[rank <= k] for column in top_k))
        results.append(top_k)
    return _concat_matches(results)


def prune_candidates(
    queries: Vectors,
    radii: np.ndarray,
    candidates: Vectors,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that pass the distance test after every block. The final test is exact."""
    total_dims = queries.originals.shape[1]
    scanned_dims = 0
    unique_queries, inverse = np.unique(query_idx, return_inverse=True)
    norms = np.sqrt(
        sum(
            np.square(block[unique_queries], dtype=float).sum(axis=1)
            for block in queries.blocks
        )
    )
    padded_radii = (
        radii[unique_queries]
        + _ROUNDING_TOLERANCE * (radii[unique_queries] + norms)
        + _FLOAT32_INFO.tiny
    )
    sq_radii = np.square(padded_radii)[inverse]
    partial_sq_dist = np.zeros(len(query_idx))
    for query_block, block in zip(queries.blocks, candidates.blocks):
        difference = np.subtract(
            block.take(candidate_idx, axis=0),
            query_block.take(query_idx, axis=0),
            dtype=float,
        )
        partial_sq_dist += np.einsum("ij,ij->i", difference, difference)
        scanned_dims += block.shape[1]
        threshold_ratio = min(
            1.0, scanned_dims / total_dims * (1 + SIGNIFICANCE / scanned_dims**0.5) ** 2
        )
        keep = np.flatnonzero(partial_sq_dist <= threshold_ratio * sq_radii)
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        partial_sq_dist = partial_sq_dist[keep]
        sq_radii = sq_radii[keep]
    return query_idx, candidate_idx


def _chunk_indices(count: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + CHUNK_ROWS, count))
        for start in range(0, count, CHUNK_ROWS)
    ]


def _concat_matches(parts: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts)))


def _rank_matches(matches: Matches) -> tuple[Matches, np.ndarray]:
    order = np.lexsort((matches.vec_id, matches.distance, matches.query))
    matches = Matches(*(column[order] for column in matches))
    return (
        matches,
        np.arange(len(order)) - np.searchsorted(matches.query, matches.query) + 1,
    )
