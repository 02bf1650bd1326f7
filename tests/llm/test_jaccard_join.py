import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import jaccard_join, tiles
from martwright.llm.arrays import binary_to_matrix, matrix_to_binary
from martwright.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from martwright.llm.lsh_forest import LshForest
from martwright.llm.queries import near_duplicate_classes
from martwright.operators import joins
from tests.llm.support import (
    make_docs_df,
    jaccard,
    make_random_text,
    shingles,
    make_edge_case_texts,
    apply_random_edits,
)
from tests.support.rows import collect_by_key, make_df, collect_sorted_tuples


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and link count by comparing all pairs."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text)))
        for doc_id, text in texts.items()
        if text is not None
    }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for left, right in itertools.combinations(shingle_sets, 2):
        if (
            0.7 < len(shingle_sets[left]) / len(shingle_sets[right]) < 1.4
            and jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return {doc_id: (min(clusters[doc_id]), link_counts[doc_id]) for doc_id in texts}


def test_clusters_and_link_counts_match_brute_force_on_sample(spark, corpus, documents):
    expected = brute_force_clusters({doc["doc_id"]: doc["text"] for doc in documents})
    assert (
        collect_by_key(
            near_duplicate_classes(spark, corpus), "doc_id", "class_id", "n_links"
        )
        == expected
    )


def test_large_table_paths_handle_skew_chains_and_edge_cases(
    spark, huge, settings, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    base = make_random_text(1, 100)
    passage = make_random_text(2, 60)
    chain = make_random_text(3, 300).split()
    long_text = make_random_text(4, 60_000)
    texts = [
        *[base] * 120,
        *(apply_random_edits(base, seed, 1 + seed % 3) for seed in range(90)),
        *(f"{passage} {make_random_text(100 + seed, seed)}" for seed in range(50)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 200, 8)),
        *("a b c d e f g h", "a b c d e f g h i", "j k l m n o p", "j k l m n o p q"),
        *(
            long_text,
            apply_random_edits(long_text, 1, 50),
            f"{long_text} {make_random_text(5, 30_000)}",
        ),
        *(None, None, "", " ", "Few words", "few  WORDS", "words few"),
    ]
    actual = collect_by_key(
        cluster_near_duplicates(make_docs_df(spark, texts)),
        "doc_id",
        "class_id",
        "n_links",
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))
    assert (
        actual[texts.index("a b c d e f g h")][1],
        actual[texts.index("j k l m n o p")][1],
    ) == (1, 0)


def test_large_near_duplicate_cluster_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    fetch_counts = []
    original_with_texts = jaccard_join._with_texts

    def spy_with_texts(members, docs):
        fetch_counts.append(members.count())
        return original_with_texts(members, docs)

    monkeypatch.setattr(jaccard_join, "_with_texts", spy_with_texts)
    near_duplicates = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.format_string(f"{make_random_text(1, 60)} %d", "id"),
    )
    clusters = (
        cluster_near_duplicates(near_duplicates.toDF("doc_id", "text"))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert collect_sorted_tuples(clusters, *clusters.columns) == [(0, 19_999, 20_000)]
    # Comparing the cluster's 20 blocks pairwise would fetch each text at least 20 times.
    assert sum(fetch_counts) < 5 * 20_000


def test_deduplication_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c, text_d, text_e = (
        make_random_text(seed, 100) for seed in range(5)
    )
    rows = [
        (2, text_a),
        (1, apply_random_edits(text_a, 1, 1)),
        (None, text_a),
        (3, text_b),
        (3, text_b),
        (4, text_b),
        (4, text_c),
    ]
    rows += [(None, text_d), (None, text_d), (5, text_e), (6, None), (7, None)]
    extra_columns = {"digest": F.lit("kept"), "row": F.lit(1), "leads": F.lit(False)}
    docs = (
        make_df(spark, rows, "doc_id long, text string")
        .withColumns(extra_columns)
        .select(*extra_columns, "text", "doc_id")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        (None, text_d),
        rows[1],
        (3, text_b),
        (4, text_c),
        *rows[-3:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_shingle_counts_match_python_reference():
    texts = [*make_edge_case_texts(500, longest=60), "a " * 50]
    assert LshForest().shingles(pa.array(texts)).lengths.tolist() == [
        len(shingles(text)) for text in texts
    ]


def test_uses_longest_prefixes_that_meet_target_recall():
    for forest in (
        LshForest(),
        LshForest(threshold=0.5),
        LshForest(target_recall=0.999, trees=10),
    ):
        increased_depths = [min(forest.depths) + 1, *sorted(forest.depths)[1:]]
        assert (
            forest.recall(increased_depths)
            < forest.target_recall
            <= forest.recall(forest.depths)
        )
    with pytest.raises(ValueError, match="take more"):
        LshForest(trees=2)


def test_prefix_collision_rate_at_threshold_matches_theory():
    forest = LshForest()
    texts = [make_random_text(seed, 104) for seed in range(2_000)]
    truncated = [" ".join(text.split()[:84]) for text in texts]
    labels = [
        binary_to_matrix(forest.sign(pa.array(side)).field("labels"), np.uint32)
        for side in (texts, truncated)
    ]
    matches = (labels[0] == labels[1]).reshape(len(texts), forest.trees, -1)
    assert matches.cumprod(axis=2).mean(axis=(0, 1)) == pytest.approx(
        0.8 ** np.arange(1, 6), abs=0.01
    )
    assert matches.all(axis=2).any(axis=1).mean() >= 0.998


def test_sparse_leaves_match_on_shorter_prefixes_than_dense_leaves():
    dense_labels = [[2, 2, branch, 0, 0] for branch in (1, 2) for _ in range(10)]
    labels = [
        [0] * 5,
        [1, 1, 1, 1, 1],
        [1, 1, 2, 2, 2],
        [1, 2, 1, 1, 1],
        *dense_labels,
        [2, 2, 3, 0, 0],
        [9] * 5,
    ]
    leaves = {
        "no": range(26),
        "tree": [19] * 26,
        "label": matrix_to_binary(np.array(labels, np.uint32)),
    }
    matched = LshForest().match(pa.record_batch(leaves)).to_pylist()
    nodes = [
        [leaf["no"] for leaf in node]
        for _, node in itertools.groupby(matched, lambda leaf: leaf["node"])
    ]
    assert nodes == [[0], [1, 2], list(range(4, 14)), list(range(14, 24)), [25]]
