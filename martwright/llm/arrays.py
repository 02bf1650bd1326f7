"""Ragged arrays backed by flat NumPy arrays, with helpers to represent texts as rows of word indices."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values. Each output bit depends on all input bits."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> np.uint64(shift))
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(_LAST_SHIFT))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]`` and the rows cover all values."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype: type | str = np.uint8) -> "Ragged":
        """View the bytes of an Arrow string or binary array as rows of ``dtype`` values."""
        _, offsets_buffer, data_buffer = (
            rows := rows.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.py_buffer((self.bounds * self.values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(self.bounds[row_indices] - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return Ragged(self.values[value_indices], offsets)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Treat each value as a row index into ``lookup`` and replace it with that row's values."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.bounds[self.bounds])

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers."""
        return np.diff(lengths_to_offsets(self.values)[self.bounds])


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with one value per row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def binary_to_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Convert the output of ``matrix_to_binary`` back to a matrix. Requires at least one row."""
    return Ragged.from_binary(rows, dtype).values.reshape(len(rows), -1)


def split_words(
    texts: pa.Array, split: Callable = pc.utf8_split_whitespace
) -> tuple[pa.Array, Ragged]:
    """Split and dictionary-encode texts, returning the distinct words and each text's word indices.

    Most words repeat, so processing each distinct word once is much cheaper than a full pass over the text.
    """
    word_lists = split(texts)
    words = word_lists.flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    return words.dictionary, Ragged(
        indices[is_word], lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))
