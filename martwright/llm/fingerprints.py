"""Compute 128-byte fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each word shingle once and keeps the minimum hash in each of
256 ranges, or bins. An empty bin is filled from the first non-empty bin in its own random probe sequence (optimal
densification; Shrivastava, 2017). Only four low-order bits per bin are stored (Li and König, 2010).

All column expressions use built-in functions, so no Python workers or shuffles are needed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 8
BINS = 1 << BIN_BITS
BITS_PER_MINHASH = 4

_BINS_PER_WORD = 64 // BITS_PER_MINHASH
_LOWEST_BIT_OF_EACH_BIN = sum(1 << shift for shift in range(0, 64, BITS_PER_MINHASH))
# Number of independent random probes before falling back to all bins in pseudo-random order.
_RANDOM_PROBES = 12


def fingerprint(text: Column | str, shingle_words: int = 5) -> Column:
    """Return the fingerprint of the full text as an array of 16 longs.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words forms one shingle,
    and null is treated as an empty string. The result depends only on the text and is never null.
    """
    words = F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+"), ""
    )
    hashes = _let(
        words, lambda words: F.sort_array(_shingle_hashes(words, shingle_words))
    )
    minima = _let(
        hashes,
        lambda hashes: F.filter(
            hashes, lambda value, idx: _bin_gap(hashes, value, idx) > 0
        ),
    )
    return _let(_let(minima, _densify), _pack_bins)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints, or return null if either is null.

    The estimate is corrected for the 1-in-16 chance that bins of unrelated texts collide.
    """

    def count_differing_bins(left_word: Column, right_word: Column) -> Column:
        difference = mismatch_bits = left_word.bitwiseXOR(right_word)
        for shift in range(1, BITS_PER_MINHASH):
            mismatch_bits = mismatch_bits.bitwiseOR(
                F.shiftrightunsigned(difference, shift)
            )
        return F.bit_count(mismatch_bits.bitwiseAND(_LOWEST_BIT_OF_EACH_BIN))

    baseline_mismatches = BINS - (BINS >> BITS_PER_MINHASH)
    return F.aggregate(
        F.zip_with(left, right, count_differing_bins),
        F.lit(0),
        lambda total, count: total + count,
        lambda total: 1
        - F.least(total, F.lit(baseline_mismatches)) / baseline_mismatches,
    )


def to_hex(packed: Column | str) -> Column:
    """Format a fingerprint as 256 hexadecimal digits, one per bin."""
    return F.lower(
        F.array_join(F.transform(packed, lambda word: F.lpad(F.hex(word), 16, "0")), "")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    return F.transform(
        starts,
        lambda start: F.shiftrightunsigned(
            F.xxhash64(*(F.get(words, start + i) for i in range(shingle_words))), 1
        ),
    )


def _bin_index(value: Column) -> Column:
    return F.shiftright(value, 63 - BIN_BITS).cast("int")


def _bin_gap(sorted_hashes: Column, value: Column, idx: Column) -> Column:
    """Return the distance in bins from the previous hash to ``value``; positive if ``value`` is its bin's minimum."""
    return _bin_index(value) - F.coalesce(
        _bin_index(F.get(sorted_hashes, idx - 1)), F.lit(-1)
    )


def _scatter_to_bins(minima: Column) -> Column:
    """Scatter the sorted minima into an array indexed by bin, with nulls for empty bins."""

    def repeat_nulls(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("long"), count)

    padded_minima = F.transform(
        minima,
        lambda value, idx: F.concat(
            repeat_nulls(_bin_gap(minima, value, idx) - 1), F.array(value)
        ),
    )
    return F.concat(
        F.flatten(padded_minima),
        repeat_nulls(BINS - 1 - _bin_index(F.element_at(minima, -1))),
    )


def _densify(minima: Column) -> Column:
    def fill_bin(bins: Column, value: Column, idx: Column) -> Column:
        probes = (
            F.get(bins, F.hash(idx, F.lit(attempt)).bitwiseAND(BINS - 1))
            for attempt in range(_RANDOM_PROBES)
        )
        # For the rest of the probe sequence, only the order of the non-empty bins matters.
        fallbacks = F.transform(
            minima,
            lambda donor: F.struct(
                F.xxhash64(idx, _bin_index(donor)), donor.alias("donor")
            ),
        )
        # Rehash with the bin index so collisions stay independent when many bins are filled from the same bin.
        return F.xxhash64(
            F.coalesce(value, *probes, F.array_min(fallbacks)["donor"]), idx
        )

    return _let(
        _scatter_to_bins(minima),
        lambda bins: F.transform(bins, lambda value, idx: fill_bin(bins, value, idx)),
    )


def _pack_bins(bins: Column) -> Column:
    def pack_word(first_bin: Column) -> Column:
        return F.aggregate(
            F.slice(bins, first_bin + 1, _BINS_PER_WORD),
            F.lit(0).cast("long"),
            lambda packed, value: F.shiftleft(packed, BITS_PER_MINHASH).bitwiseOR(
                value.bitwiseAND((1 << BITS_PER_MINHASH) - 1)
            ),
        )

    return F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(_BINS_PER_WORD)), pack_word
    )
