"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005): the per-task computations of the Jaccard similarity join.

Each tree labels a text with its own subset of MinHash values. Sorted by label, a tree's texts are the leaves of a
prefix trie, and every run with a common prefix is a node. Texts assigned to the same node are candidate pairs.

Prefixes start at full length and are shortened in two stages: first per tree, until a pair at the threshold collides
in at least one tree with the target probability, then per leaf, as long as the shorter prefix keeps the node small.
Dense regions therefore reach the target recall at minimal cost, and sparse regions have almost no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from martwright.llm.arrays import (
    Ragged,
    binary_to_matrix,
    lengths_to_offsets,
    hash_strings,
    matrix_to_binary,
    mix64,
    split_words,
)

# Number of MinHash values per label, and number of bytes per value.
FULL_DEPTH, SYMBOL_BYTES = 6, 4
# For extra recall, a leaf's prefix is shortened as far as this depth while its node has at most this many leaves.
SPARSE_DEPTH, SPARSE_LEAVES = 2, 8

# Chunk sizes for hashing shingles (sized to fit the CPU cache), intersecting them and comparing sketches.
_CACHE_CHUNK_SHINGLES = 1 << 16
_MATRIX_COLUMNS = 2_048
_SKETCHED_PAIRS = 1 << 15
_ROUNDING_TOLERANCE = 1e-12

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LshForest:
    """Finds pairs whose word-shingle Jaccard similarity reaches ``threshold``, with at least ``target_recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold lies in (0, 1], the recall in (0, 1), and a shingle has a word or more"
            )
        if self.recall([1] * self.trees) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}; take more"
            )

    def recall(self, depths: list[int]) -> float:
        """Lower bound on the probability that a pair at the threshold collides at ``depths`` and passes screening."""
        return (
            1
            - math.prod(1 - self.threshold**depth for depth in depths)
            - self._screening_loss
        )

    @cached_property
    def depths(self) -> list[int]:
        """Maximum prefix length to match in each tree."""
        depths = [FULL_DEPTH] * self.trees
        tree_cycle = cycle(range(self.trees))
        while self.recall(depths) < self.target_recall:
            depths[next(tree_cycle)] -= 1
        return depths

    @property
    def _screening_loss(self) -> float:
        return (1 - self.target_recall) / 100

    @cached_property
    def _min_agreements(self) -> int:
        """Required MinHash matches. A pair at the threshold has fewer with probability at most ``_screening_loss``."""
        n, p = self.trees * FULL_DEPTH, self.threshold
        binomial_pmf = (
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n)
        )
        return sum(cdf <= self._screening_loss for cdf in accumulate(binomial_pmf))

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as 64-bit hashes. A text shorter than a shingle counts as one."""
        vocabulary, words = split_words(pc.utf8_lower(texts))
        length = self.shingle_words
        # Zero-pad each text so that its shingles do not span into the next one.
        padded = np.insert(
            hash_strings(vocabulary)[words.values],
            np.repeat(words.bounds[1:], length),
            0,
        )
        num_windows = max(len(padded) - length + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(length):
            hashes = mix64(hashes + padded[offset : offset + num_windows])

        starts = words.bounds[:-1] + length * np.arange(len(texts))
        counts = np.maximum(words.lengths - length + 1, 1)
        keep_mask = np.zeros(num_windows, bool)
        for start, stop in zip(starts.tolist(), (starts + counts).tolist()):
            hashes[start:stop].sort()
            keep_mask[start:stop] = True
        keep_mask[1:] &= hashes[1:] != hashes[:-1]
        keep_mask[starts] = True
        return Ragged(
            hashes[keep_mask],
            lengths_to_offsets(keep_mask)[np.append(starts, num_windows)],
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, concatenated labels, and a sketch of one byte per MinHash value."""
        shingles = self.shingles(texts)
        values = (shingles.values >> np.uint64(32)).astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.trees * FULL_DEPTH + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.empty((len(texts), len(multipliers)), np.uint32)
        chunk_starts = np.flatnonzero(
            np.diff(shingles.bounds[:-1] // _CACHE_CHUNK_SHINGLES, prepend=-1)
        )
        for start, stop in pairwise([*chunk_starts, len(texts)]):
            chunk = values[shingles.bounds[start] : shingles.bounds[stop]]
            offsets = shingles.bounds[start:stop] - shingles.bounds[start]
            for column, multiplier in enumerate(multipliers):
                minhashes[start:stop, column] = np.minimum.reduceat(
                    chunk * multiplier, offsets
                )
        labels = minhashes[
            :, np.arange(len(multipliers)) % FULL_DEPTH < max(self.depths)
        ]
        columns = [
            shingles.lengths,
            matrix_to_binary(labels),
            matrix_to_binary(minhashes.astype(np.uint8)),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "labels", "sketch"])

    def match(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Assign a ``node`` to each leaf in a batch sorted by (tree, label), and drop singleton nodes.

        A node at either end of the batch may continue in the adjacent batch, so both batches treat it as dense.
        """
        trees = leaves["tree"].to_numpy()
        labels = binary_to_matrix(leaves["label"], np.uint32)
        max_depths = np.array(self.depths)[trees]
        prefixes = mix64(trees.astype(np.uint64) + 1)
        nodes = prefixes.copy()
        node_sizes = np.full(len(leaves), SPARSE_LEAVES + 1)
        for depth, symbols in enumerate(labels.T, start=1):
            prefixes = mix64(prefixes + symbols)
            run_lengths = np.diff(find_run_offsets(prefixes))
            sizes = run_lengths.copy()
            sizes[[0, -1]] = SPARSE_LEAVES + 1
            descends = (depth <= max_depths) & (
                (depth <= SPARSE_DEPTH) | (node_sizes > SPARSE_LEAVES)
            )
            nodes[descends], node_sizes[descends] = (
                prefixes[descends],
                np.repeat(sizes, run_lengths)[descends],
            )
        matched = leaves.drop_columns("label").append_column(
            "node", pa.array(nodes.view(np.int64))
        )
        return matched.filter(node_sizes > 1)

    def find_cores(self, members: pa.RecordBatch) -> pa.RecordBatch:
        """Return the members close to their tile's consensus, with its hash as ``core``. Requires complete tiles.

        The consensus is the set of shingles present in a majority of members. A text's distance from it is the number
        of missing shingles plus the threshold times the number of extra ones. Two texts are linked if their distances
        sum to at most (1 - threshold) times the consensus size, so all texts below half that bound are pairwise linked.
        """
        shingles = self.shingles(members["text"])
        cores = np.zeros(len(members), np.uint64)
        for start, stop in pairwise(find_run_offsets(members["tile"].to_numpy())):
            sets = shingles.take(np.arange(start, stop))
            distinct, inverse, counts = np.unique(
                sets.values, return_inverse=True, return_counts=True
            )
            is_majority = 2 * counts > stop - start
            consensus = distinct[is_majority]
            overlap = Ragged(is_majority[inverse], sets.bounds).sums()
            distances = (
                len(consensus) - overlap + self.threshold * (sets.lengths - overlap)
            )
            is_close = 2 * distances < (1 - self.threshold - _ROUNDING_TOLERANCE) * len(
                consensus
            )
            cores[start:stop][is_close] = xxh3_64_intdigest(consensus.tobytes())
        result = members.select(["digest", "copies"]).append_column(
            "core", pa.array(cores.view(np.int64))
        )
        return result.filter(cores > 0)

    def screen(self, members: pa.RecordBatch) -> pa.RecordBatch:
        """Keep members of candidate pairs that pass the size and sketch filters. Requires complete tiles."""
        sizes = members["size"].to_numpy()
        sketches = binary_to_matrix(members["sketch"], np.uint8)
        has_candidate = np.zeros(len(members), bool)
        for tile, pairs in _iter_candidate_pairs(members):
            for start in range(0, len(pairs[0]), _SKETCHED_PAIRS):
                left, right = (
                    tile.start + side[start : start + _SKETCHED_PAIRS] for side in pairs
                )
                max_similarity = np.minimum(sizes[left], sizes[right]) / np.maximum(
                    sizes[left], sizes[right]
                )
                agreements = (sketches[left] == sketches[right]).sum(
                    axis=1, dtype=np.int16
                )
                is_candidate = (max_similarity >= self.threshold) & (
                    agreements >= self._min_agreements
                )
                has_candidate[left[is_candidate]] = has_candidate[
                    right[is_candidate]
                ] = True
        return members.drop_columns(["size", "sketch"]).filter(has_candidate)

    def verify(self, members: pa.RecordBatch) -> pa.RecordBatch:
        """Verify candidate pairs by exact Jaccard similarity. Requires complete tiles.

        Returns each linked member with its number of linked documents and its connected component's ``root``.
        """
        shingles = self.shingles(members["text"])
        copies = members["copies"].to_numpy()
        link_counts = np.zeros(len(members), np.int64)
        roots = np.arange(len(members))
        for tile, (left, right) in _iter_candidate_pairs(members):
            sets = shingles.take(np.arange(tile.start, tile.stop))
            overlap = _intersection_sizes(sets, left, right)
            is_link = (
                overlap / (sets.lengths[left] + sets.lengths[right] - overlap)
                >= self.threshold
            )
            left, right = left[is_link], right[is_link]
            np.add.at(link_counts[tile], left, copies[tile][right])
            np.add.at(link_counts[tile], right, copies[tile][left])
            roots[tile] = tile.start + _find_component_roots(
                len(sets.lengths), left, right
            )
        columns = {
            "digest": members["digest"],
            "root": members["digest"].take(roots),
            "links": link_counts,
        }
        return pa.record_batch(columns).filter(link_counts > 0)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def _iter_candidate_pairs(members: pa.RecordBatch) -> Iterator[tuple[slice, Pairs]]:
    """Yield each tile's row slice and candidate pairs, skipping pairs already covered by a core or an earlier tree.

    A tile pairs side 1 with side 2, or the rows of side 0 with each other. ``nodes`` holds a text's core followed by
    its node in each tree, with 0 meaning none.
    """
    trees = members["tree"].to_numpy()
    sides = members["side"].to_numpy()
    nodes = members["nodes"].flatten().to_numpy().reshape(len(members), -1)
    for start, stop in pairwise(find_run_offsets(members["tile"].to_numpy()).tolist()):
        left = np.flatnonzero(sides[start:stop] != 2)
        right = np.flatnonzero(sides[start:stop] != 1)
        prev_nodes = nodes[start:stop, : trees[start] + 1].T
        seen = (
            np.where(prev_nodes == 0, 1, prev_nodes)[:, left, None]
            == prev_nodes[:, None, right]
        ).any(axis=0)
        left_idx, right_idx = np.nonzero((left[:, None] < right) & ~seen)
        if len(left_idx):
            yield slice(start, stop), (left[left_idx], right[right_idx])


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of sets by multiplying their incidence matrices."""
    order = np.argsort(sets.values)
    counts = np.diff(find_run_offsets(sets.values[order]))
    set_ids = sets.owners()[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    offsets = lengths_to_offsets(counts)

    left_rows = slice(left.max() + 1)
    right_rows = slice(right.min(), len(sets.lengths))
    overlap = np.zeros((left_rows.stop, right_rows.stop - right_rows.start))
    for start in range(0, len(counts), _MATRIX_COLUMNS):
        stop = min(start + _MATRIX_COLUMNS, len(counts))
        incidence = np.zeros((len(sets.lengths), stop - start), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[stop]],
            np.repeat(np.arange(stop - start), counts[start:stop]),
        ] = 1
        overlap += incidence[left_rows] @ incidence[right_rows].T
    return overlap[left, right - right_rows.start]


def _find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(num_rows)
    while not np.array_equal(roots[left], roots[right]):
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, min_roots)
        np.minimum.at(roots, right, min_roots)
        roots = roots[roots]
    return roots
