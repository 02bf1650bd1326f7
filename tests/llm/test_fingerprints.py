import statistics

from pyspark.sql import functions as F

from martwright.llm.fingerprints import fingerprint, estimate_jaccard, to_hex
from tests.llm.support import (
    jaccard,
    get_physical_plan,
    make_random_text,
    shingles,
    apply_random_edits,
)
from tests.support.rows import evaluate_column_function


def estimation_errors(spark, pairs: list[tuple[str, str]]) -> list[float]:
    estimates = evaluate_column_function(
        spark,
        lambda *texts: estimate_jaccard(*map(fingerprint, texts)),
        pairs,
        "string",
        "string",
    )
    assert all(0 <= estimate <= 1 for estimate in estimates)
    return [
        estimate - jaccard(*map(shingles, pair))
        for estimate, pair in zip(estimates, pairs)
    ]


def test_jaccard_estimate_is_unbiased(spark):
    texts = [make_random_text(seed, 1_000) for seed in range(100)]
    errors = estimation_errors(
        spark,
        [
            (text, apply_random_edits(text, seed, 2 * seed))
            for seed, text in enumerate(texts)
        ],
    )
    assert abs(statistics.mean(errors)) < 0.01 and statistics.stdev(errors) < 0.04


def test_densification_preserves_accuracy_when_most_bins_are_empty(spark):
    texts = [make_random_text(seed, 6 + seed % 30) for seed in range(200)]
    errors = estimation_errors(
        spark, [(text, text + " and three more") for text in texts]
    )
    assert abs(statistics.mean(errors)) < 0.01 and statistics.stdev(errors) < 0.05


def test_jaccard_estimate_corrects_for_hash_collisions(spark):
    errors = estimation_errors(
        spark,
        [
            (make_random_text(seed, seed % 50), make_random_text(-seed - 500, 20))
            for seed in range(100)
        ],
    )
    assert statistics.mean(errors) < 0.015 and max(errors) < 0.08


def test_fingerprint_does_not_truncate_long_text(spark):
    prefix = make_random_text(1, 100_000)
    (error,) = estimation_errors(
        spark, [(prefix, f"{prefix} {make_random_text(2, 100_000)}")]
    )
    assert abs(error) < 0.1


def test_fingerprint_ignores_case_and_whitespace_but_not_word_order(spark):
    texts = [None, "", " \n", "One two", " one\u3000TWO ", "two one"]
    null, empty, blank, baseline, reformatted, reordered = evaluate_column_function(
        spark, lambda text: to_hex(fingerprint(text)), texts, "string"
    )
    assert null == empty == blank != baseline == reformatted != reordered
    assert len(bytes.fromhex(baseline)) == 128
    assert evaluate_column_function(spark, fingerprint, [], "string") == []


def test_physical_plan_has_no_python_udfs_or_shuffle(spark):
    plan = get_physical_plan(
        spark.range(3).select(fingerprint(F.col("id").cast("string")))
    )
    assert "Python" not in plan and "Exchange" not in plan
