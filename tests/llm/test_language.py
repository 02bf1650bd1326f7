"""Language identification tests. The languages defined here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.llm import language
from martwright.llm.language import (
    FILTER_ROWS,
    LanguageModel,
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from martwright.llm.queries import document_languages
from tests.llm.support import make_docs_df, get_physical_plan
from tests.support.rows import collect_by_key, make_df, collect_sorted_tuples

# Use ten languages so the bitmasks need a second byte. Each has its own three-letter alphabet.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzäöüя"[3 * i : 3 * i + 3] for i in range(10)
}


def make_language_text(alphabet: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (name, make_language_text(alphabet, 300))
        for name, alphabet in ALPHABETS.items()
    ]
    rows += [
        ("twin", make_language_text(ALPHABETS["l0"], 290)),
        (None, "ζζζ"),
        ("mute", "123"),
        ("mute", None),
    ]
    return fit_languages(make_df(spark, rows, "lang string, text string"))


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus, documents, tmp_path
):
    predictions = collect_by_key(
        document_languages(spark, corpus), "doc_id", "held_out", "lang_pred", "score"
    )
    held_out = [doc for doc in documents if predictions[doc["doc_id"]][0]]
    assert 0.2 < len(held_out) / len(documents) < 0.3
    assert sum(
        predictions[doc["doc_id"]][1] == doc["lang"] for doc in held_out
    ) >= 0.98 * len(held_out)

    relabelled = [
        doc | {"lang": "xx"} if predictions[doc["doc_id"]][0] else doc
        for doc in documents
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert (
        collect_by_key(
            document_languages(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "lang_pred",
            "score",
        )
        == predictions
    )


def test_identifies_each_language_and_breaks_ties_by_training_size(model):
    predictions = model.predict_texts(
        pa.array(
            [
                make_language_text(alphabet, 5, seed=1).upper()
                for alphabet in ALPHABETS.values()
            ]
        )
    )
    assert predictions.to_pylist() == [
        {"lang_pred": name, "score": 1.0} for name in ALPHABETS
    ]
    assert set(model.languages) == {*ALPHABETS, "twin"}


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark, model):
    mixed_language_text = (
        f"{make_language_text('def', 200_000)} {make_language_text('ghi', 300_000)}"
    )
    docs = make_docs_df(spark, [None, "", "12 ... ²", mixed_language_text]).withColumn(
        "score", F.lit("old")
    )
    identified = identify_languages(docs.union(docs.where("doc_id = 0")), model)
    assert "Exchange" not in get_physical_plan(identified)
    assert collect_sorted_tuples(identified, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in (0, 0, 1, 2)),
        (3, "l2", pytest.approx(0.6, abs=0.01)),
    ]


def test_filter_drops_only_texts_without_a_known_language(spark, model):
    filtered = filter_known_languages(
        make_docs_df(spark, ["abc def", "αβγ δεζ", "42", None, "c!"]), model
    )
    assert collect_sorted_tuples(filtered, *filtered.columns) == [
        (0, "abc def"),
        (4, "c!"),
    ]


def test_prediction_corrects_for_saturated_bloom_filter_false_positives(model):
    sparse = model.masks[0] & 1
    saturated = (np.random.default_rng(1).random(FILTER_ROWS) < 0.9).astype(np.uint8)
    rates = np.array([sparse.mean(), saturated.mean()]) ** 3
    text = pa.array(
        [
            f"{make_language_text(ALPHABETS[model.languages[0]], 1_000)} {make_language_text('αβγδεζηθικλμνξοπρστυφχψω', 1_000)}"
        ]
    )
    for false_positive_rates, expected in ((rates, "sparse"), (np.zeros(2), "crowded")):
        two_language_model = LanguageModel(
            ("sparse", "crowded"),
            np.array([sparse | saturated << 1]),
            false_positive_rates,
        )
        assert two_language_model.predict_texts(text).field(
            "lang_pred"
        ).to_pylist() == [expected]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_languages(make_df(spark, [], "lang string, text string"))
    assert collect_sorted_tuples(
        identify_languages(make_docs_df(spark, ["abc"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(make_docs_df(spark, []), empty_model).count() == 0


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(make_df(spark, ALPHABETS.items(), "lang string, text string"))
