"""Score text toxicity by matching clauses against a weighted finite-state grammar.

The grammar (``clause_grammar``) is fixed. Labels are used to learn which words and stems are insults, and to
calibrate a probability from a text's length and the total weight of its matched clauses.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import Ragged, hash_strings, mix64, split_words
from martwright.llm.clause_grammar import CUE_WORDS, Machine, Symbol, abuse_grammar
from martwright.llm.sampling import bounded_sample
from martwright.llm.tasks import map_texts, prepare_workers, slices, text_or_empty
from martwright.workspace import cached, materialize_narrow, short_lived_results

THRESHOLD = 0.3
MAX_EXAMPLES_PER_CLASS = 4_000

# Built-in English, German, French and Spanish insults, recognized without training.
KNOWN_INSULTS = "idiot moron imbecile bastard asshole dummkopf arschloch imbécile connard crétin idiota imbécil"
STEM_LENGTHS = range(4, 9)
# Toxic-to-clean frequency ratios at which a word qualifies as an insult, and at which it reaches full weight.
MIN_RATE_RATIO, FULL_RATE_RATIO = 15, 100
# Log-odds coefficients for 1, ln(clause weight + 0.1) and ln(1 + tokens / 200). Used as is until calibrated on labels.
PRIOR_COEFFICIENTS = (0.5, 3.0, -2.0)

_CUES = {word: symbol for symbol, words in CUE_WORDS.items() for word in words.split()}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights (0 to 1) for insult words and stems, and the coefficients that calibrate the score."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(KNOWN_INSULTS.split(), 1.0)
    )
    stems: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS
    grammar: Machine = field(default_factory=abuse_grammar)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``toxic_clauses``, their total ``weight``, and the number of ``tokens``."""
        return map_texts(
            text,
            self.assess_texts,
            "score double, toxic_clauses long, weight double, tokens long",
        )

    def assess_texts(self, texts: pa.Array) -> pa.Array:
        vocab, tokens = _tokenize(texts)
        symbols, token_weights = self._look_up(vocab)
        stream = symbols[tokens.values]
        clauses = Ragged(
            tokens.values, np.append(0, np.flatnonzero(stream == Symbol.END) + 1)
        )

        # Skip clauses with no insult or violent verb, since every path through them has zero weight.
        triggers = np.flatnonzero(
            (stream == Symbol.INSULT) | (stream == Symbol.VIOLENCE)
        )
        clause_indices = np.unique(
            np.searchsorted(clauses.bounds, triggers, side="right") - 1
        )
        candidates = clauses.take(clause_indices)
        arc_weights = (
            np.array(self.grammar.weights(symbols[candidates.values].tolist()))
            * token_weights[candidates.values]
        )
        clause_weights = np.bincount(
            candidates.owners(), arc_weights, len(clause_indices)
        )

        text_indices = (
            np.searchsorted(tokens.bounds, clauses.bounds[clause_indices], side="right")
            - 1
        )
        weight = np.bincount(text_indices, clause_weights, len(texts)).astype(float)
        match_counts = np.bincount(
            text_indices[clause_weights > 0], minlength=len(texts)
        )
        score = _logistic(
            (_build_features(weight, tokens.lengths) * self.coefficients).sum(axis=1)
        )
        return pa.StructArray.from_arrays(
            [score, match_counts, weight, tokens.lengths],
            ["score", "toxic_clauses", "weight", "tokens"],
        )

    def _look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and weight. An insult takes the maximum weight of its word and stem matches."""
        weights = _lookup_token_values(tokens, self.insults)
        for length in {len(stem) for stem in self.stems}:
            weights = np.maximum(
                weights,
                _lookup_token_values(
                    pc.utf8_slice_codeunits(tokens, 0, length), self.stems
                ),
            )
        cue = _lookup_token_values(tokens, _CUES).astype(np.uint8)
        is_insult = (weights > 0) & (cue == Symbol.OTHER)
        return np.where(is_insult, np.uint8(Symbol.INSULT), cue), np.where(
            is_insult, weights, 1.0
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text), using at most ``max_per_class`` ``labels`` (doc_id, toxic) per class.

    Labels with nulls or no matching document are ignored. A document with conflicting labels is treated as toxic.
    If either class is missing, the default model is returned.
    """
    prepare_workers(docs.sparkSession)
    doc_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return ToxicityModel()
    toxic, clean = (
        bounded_sample(
            doc_labels.where(F.col("toxic") == label),
            "doc_id",
            class_sizes[label],
            max_per_class,
        )
        for label in (True, False)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(
        F.max(text_or_empty("text")).alias("text")
    )
    with short_lived_results(), cached(deduplicated) as examples:
        model = _learn_insult_weights(examples)
        scored = examples.select("toxic", model.assess("text").alias("found"))
        calibration_data = scored.select(
            "toxic", "found.weight", "found.tokens"
        ).toArrow()
    return replace(model, coefficients=_calibrate(calibration_data, class_sizes))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``, else 0) and ``toxic_clauses`` to every row.

    Scoring uses the full text and no other column, and needs no shuffle. Null text is treated as empty. Duplicate
    rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    result = model.assess(text_col)
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "toxic_clauses": result["toxic_clauses"],
        }
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(model.assess(text_col)["score"] < threshold)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split into lowercase words and single punctuation marks. Each line, and so each text, ends with '¶'."""
    lines = pc.replace_substring(pc.utf8_lower(texts.cast(pa.string())), "\n", " ¶ ")
    chunks, text_chunks = split_words(pc.binary_join_element_wise(lines, "¶", " "))
    spaced = pc.replace_substring_regex(
        pc.replace_substring(chunks, "’", "'"), r"[^\pL\pM\pN']|^'|'\B", r" \0 "
    )
    vocab, chunk_tokens = split_words(spaced)
    return vocab, text_chunks.expand(chunk_tokens)


def _lookup_token_values(tokens: pa.Array, table: Mapping[str, float]) -> np.ndarray:
    """Look up each token's value in ``table``, defaulting to 0."""
    indices = pc.index_in(tokens, pa.array(list(table), pa.string())).fill_null(
        len(table)
    )
    return np.array([*table.values(), 0.0])[indices.to_numpy()]


def _hash_word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word with a hash of it and its two neighbours. End-of-text tokens separate adjacent texts."""
    for rows in (batch[span] for batch in batches for span in slices(batch["text"])):
        vocab, tokens = _tokenize(rows["text"])
        hashes = hash_strings(vocab)[tokens.values]
        context = mix64(mix64(np.roll(hashes, 1)) + np.roll(hashes, -1)) + hashes
        columns = {
            "toxic": rows["toxic"].take(tokens.owners()),
            "entry": vocab.take(tokens.values),
            "context": context.view(np.int64),
        }
        yield pa.record_batch(columns).filter(
            pc.utf8_is_alpha(vocab).take(tokens.values)
        )


def _learn_insult_weights(examples: DataFrame) -> ToxicityModel:
    """Learn word and stem weights, counting distinct contexts so that duplicate toxic texts do not inflate them."""
    contexts = examples.mapInArrow(
        _hash_word_contexts, "toxic boolean, entry string, context long"
    ).distinct()
    toxic = F.col("toxic")
    word_counts = contexts.groupBy("entry").agg(
        F.count_if(toxic).alias("bad"), F.count_if(~toxic).alias("good")
    )
    words = materialize_narrow(word_counts)
    vocab_size, toxic_total, clean_total = words.agg(
        F.count("*"), F.sum("bad"), F.sum("good")
    ).first()
    default_model = ToxicityModel()
    if not (toxic_total and clean_total):
        return default_model

    toxic_count = F.col("bad")
    clean_count = F.col("good")
    rate_ratio = (toxic_count / toxic_total) / ((clean_count + 0.5) / clean_total)
    # The log-likelihood ratio against equal class rates must exceed the maximum expected by chance across all words.
    log_likelihood_ratio = sum(
        F.when(
            count > 0,
            count
            * F.log(
                count
                / (toxic_count + clean_count)
                * ((toxic_total + clean_total) / total)
            ),
        ).otherwise(0)
        for count, total in ((toxic_count, toxic_total), (clean_count, clean_total))
    )
    is_insult = (rate_ratio >= MIN_RATE_RATIO) & (
        log_likelihood_ratio >= math.log(vocab_size)
    )
    weight = F.least(F.log(rate_ratio) / math.log(FULL_RATE_RATIO), F.lit(1.0))

    # Aggregate by stem to catch word forms that are too rare to be significant individually.
    stems = (
        words.where(~is_insult)
        .withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .where(F.length("entry") >= F.col("length"))
        .groupBy(F.left("entry", "length").alias("entry"))
        .agg(F.sum(toxic_count).alias("bad"), F.sum(clean_count).alias("good"))
    )
    insults, stems = (
        dict(counts.where(is_insult).select("entry", weight).collect())
        for counts in (words, stems)
    )
    return replace(
        default_model, insults=insults | dict(default_model.insults), stems=stems
    )


def _build_features(weight: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(weight)), np.log(weight + 0.1), np.log1p(token_counts / 200)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(
    examples: pa.Table, class_sizes: Mapping[bool, int], iterations: int = 200
) -> tuple[float, ...]:
    """Fit a logistic regression with a unit normal prior, weighting classes to match the full label distribution."""
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    toxic = examples["toxic"].to_numpy()
    if toxic.all() or not toxic.any():
        return PRIOR_COEFFICIENTS
    features = _build_features(
        examples["weight"].to_numpy(), examples["tokens"].to_numpy()
    )
    sample_weights = np.where(
        toxic, class_sizes[True] / toxic.sum(), class_sizes[False] / (~toxic).sum()
    )
    sample_weights /= sample_weights.mean()
    # Exclude toxic texts with no matched clause: the grammar cannot detect them, so they would only flatten the curve.
    sample_weights[toxic & (examples["weight"].to_numpy() == 0)] = 0

    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    rhs = features.T @ (sample_weights * (toxic - 0.5)) + prior
    for _ in range(iterations):
        # Use the Jaakkola-Jordan quadratic bound, which cannot overshoot as Newton's method can.
        margin = np.abs(features @ coefficients).clip(1e-9)
        curvature = sample_weights * np.tanh(margin / 2) / (2 * margin)
        coefficients = np.linalg.solve(
            features.T * curvature @ features + np.eye(len(prior)), rhs
        )
    return tuple(coefficients.tolist())
