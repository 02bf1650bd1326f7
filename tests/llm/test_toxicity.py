"""Toxicity scoring tests. The insults and threats are synthetic test data."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm.clause_grammar import Symbol, abuse_grammar
from martwright.llm.queries import document_toxicity, train_toxicity_model
from martwright.llm.tables import is_held_out, read_table
from martwright.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import make_docs_df, get_physical_plan
from tests.support.rows import make_df, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def make_filler_words(seed: int, num_words: int = 30) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("bdfgkl", k=3)) for _ in range(num_words)]


def test_clause_weight_depends_on_context():
    expected = {
        "An idiot.": 1,
        "You are an IDIOT!!": 2,
        "You’re an 'idiot'": 2,
        "idiot,moron": 2.25,
        "You are not an idiot.": 0.2,
        "Not now, idiot": 1,
        "She said you are an idiot.": 0.6,
        'The word "idiot" is rude': 0.3,
        "She said so. Idiot": 1,
        "Thank you\nidiot": 1,
        "I will kill you": 3,
        "Ich werde dich töten": 3,
        "I would never kill you": 0,
        "He wrote: I will kill you": 0.9,
        "Kill the process, you know how": 0,
        "An idiom": 0,
    }
    weights = (
        ToxicityModel()
        .assess_texts(pa.array(list(expected)))
        .field("weight")
        .to_pylist()
    )
    assert dict(zip(expected, weights)) == pytest.approx(expected)


def test_clause_end_resets_every_state_to_start():
    assert {transitions[Symbol.END] for transitions in abuse_grammar().arcs} == {
        (0, 0.0)
    }


def test_held_out_precision_and_recall_on_sample(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored = (
        document_toxicity(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    outcomes = collect_sorted_tuples(scored, "toxic", "predicted")
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, corpus, "labels").withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, corpus, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline = train_toxicity_model(spark, corpus)
    retrained = train_toxicity_model(spark, str(tmp_path))
    assert (baseline.insults, baseline.stems, baseline.coefficients) == (
        retrained.insults,
        retrained.stems,
        retrained.coefficients,
    )


def test_learns_toxic_words_and_stems_but_not_incidental_words_in_duplicates(spark):
    def make_text(seed: int, *extra_words: str) -> str:
        words = make_filler_words(seed)
        return " ".join(
            [
                *words[:10],
                *extra_words[:1],
                *words[10:20],
                *extra_words[1:],
                *words[20:],
            ]
        )

    word_forms = [
        f"zorbl{vowel}{consonant}" for vowel in "aeiou" for consonant in "mnprst"
    ]
    toxic_texts = [
        make_text(seed, "snarg", form) for seed, form in enumerate(word_forms)
    ] + [make_text(99, "snarg", "bystander")] * 40
    texts = [*toxic_texts, *(make_text(seed) for seed in range(100, 400))]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels += [(0, 0), (None, 1), (5, None), (9_999, 1)]
    model = fit_toxicity(
        make_docs_df(spark, texts).withColumn("toxic", F.lit("clash")),
        make_df(spark, labels, LABEL_SCHEMA),
    )

    eval_texts = [
        make_text(500, "snarg", "snarg"),
        make_text(501, "zorblyx", "zorblyz"),
        make_text(502, "bystander", "bystander"),
    ]
    scores = model.assess_texts(pa.array(eval_texts)).field("score").to_pylist()
    assert [score >= 0.3 for score in scores] == [True, True, False]


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark):
    text_with_toxic_suffix = "All is well. " * 200_000 + "You idiot. " * 2_000
    docs = make_docs_df(
        spark, [None, "", "...", "You idiot", text_with_toxic_suffix]
    ).withColumn("score", F.lit("old"))
    docs = docs.union(docs.where("doc_id = 3"))
    model = fit_toxicity(docs, make_df(spark, [], LABEL_SCHEMA))
    scored = score_toxicity(docs, model)
    assert "Exchange" not in get_physical_plan(scored)
    actual = collect_sorted_tuples(
        scored, "doc_id", "predicted", "toxic_clauses", "score"
    )
    assert [row[1:3] for row in actual] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
        (1, 2_000),
    ]
    assert 0 < actual[0][3] == actual[1][3] < 0.01
    assert collect_sorted_tuples(drop_toxic(docs, model), "doc_id", "score") == [
        (0, "old"),
        (1, "old"),
        (2, "old"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no_documents", "no_words"])
def test_learns_no_insults_from_empty_training_texts(spark, texts):
    docs = make_docs_df(spark, texts)
    model = fit_toxicity(docs, make_df(spark, [(0, 0), (1, 1)], LABEL_SCHEMA))
    assert model.insults == ToxicityModel().insults
    assert collect_sorted_tuples(score_toxicity(docs, model), "predicted") == [
        (0,)
    ] * len(texts)
