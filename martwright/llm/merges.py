"""Vectorized application of a byte-level BPE tokenizer's merges to batches of text pieces."""

import os
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from martwright.llm.arrays import Ragged, lengths_to_offsets

# Token ids are serialized as binary values of consecutive little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# Bytes that map to themselves in a byte-level vocabulary: the visible Latin-1 characters.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NO_MERGE = np.iinfo(np.uint32).max


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Invisible bytes map to consecutive code points from U+0100."""
    extra_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _VISIBLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def parse_merge_pairs(model: Mapping) -> list[tuple[str, str]]:
    """Parse the merges in the ``model`` section of a tokenizer file, in priority order.

    Every merge must come after all merges that produce its input tokens, as it does in a trained tokenizer.
    """
    pairs = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    if any(
        rank_by_token.get(token, -1) >= rank
        for rank, pair in enumerate(pairs)
        for token in pair
    ):
        raise ValueError("The merge list uses a token before the merge that makes it")
    return pairs


def compute_lookahead_bytes(pairs: Sequence[tuple[str, str]]) -> int:
    """Return how many bytes must follow a token to guarantee that further input cannot change it.

    Changes propagate left from the end of the input, one token per merge and only through merges of increasing
    rank. A merge makes its left token unstable if its right token may lie past the end, or starts with the previous
    unstable token. The lookahead is the length in bytes of the longest such chain.
    """
    chain_bytes: dict[str, int] = defaultdict(int)
    for left, right in pairs:
        right_chain_bytes = max(
            chain_bytes.get(right[:length], 0) for length in range(1, len(right) + 1)
        )
        chain_bytes[left] = max(chain_bytes[left], len(left) + right_chain_bytes)
    return max(chain_bytes.values(), default=0)


class MergeTable:
    """Looks up and applies merges on arrays of token ids."""

    def __init__(self, vocabulary: Mapping[str, int], pairs: Sequence[tuple[str, str]]):
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            dtype=np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], ID_TYPE
        )

    def apply(self, pieces: Ragged) -> Ragged:
        """Apply merges until none remain. Each pass applies the lowest-rank merge in every unfinished piece."""
        token_ids = pieces.values.astype(ID_TYPE)
        keep_mask = np.ones(len(token_ids), bool)
        indices = np.arange(len(token_ids), dtype=np.int32)
        lengths = pieces.lengths[pieces.lengths > 0]
        is_last = np.zeros(len(token_ids), bool)
        is_last[np.cumsum(lengths) - 1] = True

        def lookup_ranks(positions: np.ndarray) -> np.ndarray:
            left = indices[positions]
            right = indices.take(positions + 1, mode="clip")
            pair_ranks = self._pairs.get_indexer(
                token_ids[left].astype(np.int64) << 32 | token_ids[right]
            )
            return np.where(
                is_last[left] | (pair_ranks < 0), _NO_MERGE, pair_ranks
            ).astype(np.uint32)

        ranks = lookup_ranks(indices)
        while len(lengths):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            repeated_min_ranks = np.repeat(min_ranks, lengths)
            is_active = repeated_min_ranks != _NO_MERGE
            merge_positions = _drop_overlaps(
                np.flatnonzero(is_active & (ranks == repeated_min_ranks))
            )
            token_ids[indices[merge_positions]] = self._merged[ranks[merge_positions]]
            is_last[indices[merge_positions]] = is_last[indices[merge_positions + 1]]
            keep_mask[indices[merge_positions + 1]] = is_active[merge_positions + 1] = (
                False
            )

            is_stale = np.zeros(len(ranks), bool)
            is_stale[merge_positions] = is_stale[merge_positions - 1] = True
            lengths = np.add.reduceat(is_active, starts, dtype=np.int32)[
                min_ranks != _NO_MERGE
            ]
            active = np.flatnonzero(is_active)
            indices, ranks, stale = (
                indices[active],
                ranks[active],
                np.flatnonzero(is_stale[active]),
            )
            ranks[stale] = lookup_ranks(stale)
        return Ragged(
            token_ids[keep_mask], lengths_to_offsets(keep_mask)[pieces.bounds]
        )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of adjacent positions (as in 'aaaa'), starting with the first."""
    is_adjacent = np.diff(positions, prepend=-2) == 1
    if not is_adjacent.any():
        return positions
    run_start = np.maximum.accumulate(np.where(is_adjacent, 0, positions))
    return positions[(positions - run_start) % 2 == 0]
