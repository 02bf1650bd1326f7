"""Corpus pipeline tests. The injected documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from martwright.llm.tables import read_table
from martwright.workspace import materialize
from tests.support.rows import collect_by_key, collect_sorted_tuples


def test_each_stage_removes_only_expected_documents(spark, corpus, documents):
    toxicity_labels = collect_by_key(
        read_table(spark, corpus, "labels"), "doc_id", "toxic"
    )
    clean_doc = next(
        doc
        for doc in documents
        if toxicity_labels.get(doc["doc_id"]) == 0 and doc["n_chars"] > 3_000
    )
    injected_by_stage = {
        "language_id": {
            9_001: None,
            9_002: "",
            9_003: "12 + 34",
            9_004: "Ένα κείμενο σε άλλη γραφή",
        },
        "toxicity": {9_005: f"You idiot. {clean_doc['text'][:200]}. You moron."},
        "near_duplicates": {
            9_006: clean_doc["text"],
            9_007: clean_doc["text"] + " The end.",
        },
    }
    injected_docs = [
        clean_doc | {"doc_id": doc_id, "text": text}
        for texts in injected_by_stage.values()
        for doc_id, text in texts.items()
    ]
    rows = [
        doc | {"score": "own", "ids": 1}
        for doc in (*documents, *injected_docs, clean_doc)
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(rows))

    remaining_ids = {doc["doc_id"] for doc in rows}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus))
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        output_ids = {doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")}
        removed_by_stage[name], remaining_ids = remaining_ids - output_ids, output_ids

    assert (
        removed_by_stage["language_id"] == set(injected_by_stage["language_id"])
        and not removed_by_stage["packing"]
    )
    assert all(
        set(texts) <= removed_by_stage[name]
        for name, texts in injected_by_stage.items()
    )
    assert sum(
        toxicity_labels.get(doc_id) == 0 for doc_id in removed_by_stage["toxicity"]
    ) <= 0.02 * len(toxicity_labels)
    assert docs.where("start = 0").count() == len(remaining_ids)


def test_empty_corpus_returns_no_pieces(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{corpus}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
