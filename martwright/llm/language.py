"""Identify languages with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share the same hash functions and are
stored with one bit per language in each row, so three row lookups give a bitmask of all languages containing an
n-gram. The predicted language is the one with the most hits after correcting for each filter's false positive rate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import Ragged, lengths_to_offsets, mix64, split_words
from martwright.llm.tasks import map_texts, prepare_workers, slices, text_or_empty
from martwright.workspace import materialize_narrow, short_lived_results

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Minimum frequency of a characteristic n-gram within its language. At most 200,000 per language can qualify.
MIN_FREQUENCY = 5e-6
# A characteristic n-gram must also reach this fraction of its highest frequency in any language.
MIN_RELATIVE_FREQUENCY = 0.25
# Each filter takes 128 KB, so this caps the model size at 64 MB.
MAX_LANGUAGES = 512

ROW_BITS = 20
FILTER_ROWS = 1 << ROW_BITS
# An n-gram's row indices are three disjoint bit fields of its 64-bit hash.
_FIELD_SHIFTS = (0, ROW_BITS, 2 * ROW_BITS)
_MAX_BUFFERED_COUNTS = 500_000
# N-grams are extracted from words in chunks of this many bytes so the working arrays fit in the CPU cache.
_CACHE_CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """Per-language Bloom filters, in descending order of training data size.

    Bit ``i % 8`` of ``masks[i // 8]`` holds the filter for ``languages[i]``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its n-gram hit rate corrected for false positives."""
        return map_texts(text, self.predict_texts, "lang_pred string, score double")

    def predict_texts(self, texts: pa.Array) -> pa.Array:
        ngram_counts, hits = self._count_hits(texts)
        fp_rates = self.false_positive_rates[:, None]
        scores = (hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates)
        # Append a fallback row for 'undetermined', selected only when there are no n-grams or no languages.
        scores = np.vstack(
            [np.where(ngram_counts > 0, scores.clip(0, 1), -1), np.zeros(len(texts))]
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            scores.argmax(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=0)], ["lang_pred", "score"]
        )

    def _count_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram count per text and the Bloom filter hit count per language and text."""
        vocabulary, words = split_words(pc.utf8_lower(texts))
        ngram_chunks = [
            _hash_ngrams(vocabulary[chunk])
            for chunk in slices(vocabulary, _CACHE_CHUNK_BYTES)
        ]

        def sum_per_text(per_word_counts: Iterable[np.ndarray]) -> np.ndarray:
            return Ragged(
                np.concatenate([*per_word_counts])[words.values], words.bounds
            ).sums()

        hits = np.zeros((len(self.languages), len(texts)))
        for lang_offset, filters in zip(range(0, len(self.languages), 8), self.masks):
            hit_masks = [
                Ragged(_language_masks(filters, ngrams.values), ngrams.bounds)
                for ngrams in ngram_chunks
            ]
            for bit in range(min(8, len(self.languages) - lang_offset)):
                hits[lang_offset + bit] = sum_per_text(
                    Ragged(masks >> bit & 1, offsets).sums()
                    for masks, offsets in hit_masks
                )
        return sum_per_text(ngrams.lengths for ngrams in ngram_chunks), hits


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Build Bloom filters from the n-gram counts of all rows, ignoring rows with a null language or no letters."""
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        F.col(lang).alias("lang"), text_or_empty(text).alias("text")
    ).dropna(subset="lang")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, uses long"
    )
    with short_lived_results():
        counts = materialize_narrow(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        by_language = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
        totals = (
            by_language.orderBy(F.desc("total"), "lang")
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"Column {lang} has more than {MAX_LANGUAGES} languages")
        indexed_totals = totals.append_column(
            "number", pa.array(np.arange(len(totals)))
        )
        words = _build_bloom_filter_words(
            counts.join(
                F.broadcast(docs.sparkSession.createDataFrame(indexed_totals)), "lang"
            )
        ).toArrow()

    filters = np.zeros((len(totals), FILTER_ROWS // 64), "<i8")
    filters[words["number"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    masks = np.zeros((-(-len(totals) // 8), FILTER_ROWS), np.uint8)
    fill_ratios = np.zeros(len(totals))
    for lang_idx, packed in enumerate(filters):
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[lang_idx // 8] |= bits << lang_idx % 8
        fill_ratios[lang_idx] = bits.mean()
    return LanguageModel(
        tuple(totals["lang"].to_pylist()), masks, fill_ratios ** len(_FIELD_SHIFTS)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row, based only on its full text and without a shuffle.

    Null texts and texts with no letters get 'und' with a score of 0, as do all texts if the model has no languages.
    Ties go to the language with more training text. Duplicate rows are preserved, empty input gives empty output,
    and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = model.predict(text)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3, text: str = "text"
) -> DataFrame:
    """Keep rows that match a known language with a score of at least ``min_score``. Columns are unchanged."""
    prediction = model.predict(text)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _language_masks(filters: np.ndarray, ngram_hashes: np.ndarray) -> np.ndarray:
    """Return a bitmask for each n-gram of the languages whose Bloom filter matches it."""
    row_indices = (
        ngram_hashes.view(np.int64) >> shift & FILTER_ROWS - 1
        for shift in _FIELD_SHIFTS
    )
    return np.bitwise_and.reduce([filters.take(idx) for idx in row_indices])


def _hash_ngrams(words: pa.Array) -> Ragged:
    """Hash each word's character n-grams. Non-letters are treated as a space, which may only start or end an n-gram."""
    padded_text = " ".join(
        ["", *words.to_numpy(zero_copy_only=False), " " * MAX_NGRAM_LENGTH]
    )
    characters = np.frombuffer(padded_text.encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), ord(" ")).astype(
        np.uint64
    )

    word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    n_positions = word_offsets[-1]
    hashes = np.empty((n_positions, MAX_NGRAM_LENGTH), np.uint64)
    is_valid_ngram = np.empty((n_positions, MAX_NGRAM_LENGTH), bool)
    prefix_hash = np.zeros(n_positions, np.uint64)
    has_letter = np.zeros(n_positions, bool)
    no_inner_space = np.ones(n_positions, bool)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes[:, offset] = prefix_hash = mix64(
            prefix_hash + code_points[offset : offset + n_positions]
        )
        has_letter |= is_letter[offset : offset + n_positions]
        is_valid_ngram[:, offset] = has_letter & no_inner_space
        if offset:
            no_inner_space &= is_letter[offset : offset + n_positions]
    valid_indices = np.flatnonzero(is_valid_ngram)
    return Ragged(
        hashes.ravel()[valid_indices],
        np.searchsorted(valid_indices, word_offsets * MAX_NGRAM_LENGTH),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts by language within a task, flushing when the buffer exceeds its size limit."""
    buffered_counts: dict[str, pa.Table] = {}

    def accumulate(language: str, texts: pa.Array) -> None:
        vocabulary, words = split_words(pc.utf8_lower(texts))
        word_counts = np.bincount(words.values, minlength=len(vocabulary))
        counts = [buffered_counts[language]] if language in buffered_counts else []
        for chunk in slices(vocabulary, _CACHE_CHUNK_BYTES):
            ngrams = _hash_ngrams(vocabulary[chunk])
            counts.append(
                pa.table(
                    {
                        "gram": ngrams.values.view(np.int64),
                        "uses": np.repeat(word_counts[chunk], ngrams.lengths),
                    }
                )
            )
        totals = (
            pa.concat_tables(counts)
            .group_by("gram", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        buffered_counts[language] = pa.table(
            {"gram": totals["gram"], "uses": totals["uses_sum"]}
        )

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            language, counts = buffered_counts.popitem()
            yield from counts.add_column(
                0, "lang", pa.repeat(language, len(counts))
            ).to_batches()

    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in slices(texts):
                accumulate(language.as_py(), texts[text_slice])
        if sum(map(len, buffered_counts.values())) > _MAX_BUFFERED_COUNTS:
            yield from flush()
    yield from flush()


def _build_bloom_filter_words(counts: DataFrame) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter.

    Each n-gram has at most one row per language, so window partitions stay small.
    """
    frequency = F.col("uses") / F.col("total")
    characteristic_ngrams = (
        counts.where(frequency >= MIN_FREQUENCY)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .where(frequency >= MIN_RELATIVE_FREQUENCY * F.col("highest"))
    )
    row_indices = F.array(
        *(
            F.shiftrightunsigned("gram", shift).bitwiseAND(FILTER_ROWS - 1)
            for shift in _FIELD_SHIFTS
        )
    )
    return (
        characteristic_ngrams.select("number", F.explode(row_indices).alias("place"))
        .groupBy("number", F.expr("place div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
    )
