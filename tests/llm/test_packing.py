import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.merges import resolve_tokenizer_path
from martwright.llm.packing import assemble_sequences, pack_documents
from martwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, packed_pieces
from martwright.llm.word_tokens import TextTokenizer, WordTokenizer, load_tokenizer
from tests.llm.support import (
    make_docs_df,
    get_physical_plan,
    make_random_text,
    make_edge_case_texts,
)
from tests.support.rows import collect_records, make_df, collect_sorted_tuples


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def assert_contiguous(pieces: list[dict], sequence_length: int) -> None:
    global_offset = 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        global_offset += piece["length"]


@pytest.mark.parametrize(
    ("name", "kind"), [(WORD_TOKENIZER, WordTokenizer), (BYTE_TOKENIZER, TextTokenizer)]
)
def test_token_ids_match_tokenizers_library(name, kind):
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    assert type(tokenizer) is kind
    for texts in (make_edge_case_texts(5_000), [""], ["a" * 100_000]):
        encoded = tokenizer.encode(pa.array(texts)).to_binary().to_pylist()
        assert list(map(ids_of, encoded)) == reference_token_ids(texts, name)


def test_each_sample_token_is_in_exactly_one_piece(spark, corpus, documents):
    pieces = collect_records(packed_pieces(spark, corpus))
    assert_contiguous(pieces, 4_096)
    texts = [doc["text"] for doc in documents]
    expected = {
        doc["doc_id"]: [*ids, 2]
        for doc, ids in zip(documents, reference_token_ids(texts))
    }
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids, start = expected[piece["doc_id"]], token_counts[piece["doc_id"]]
        checksum = zlib.crc32(np.array(ids[start : start + piece["length"]], "<u4"))
        assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == (
            start,
            checksum,
            len(ids),
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_packs_edge_case_documents_in_order_across_partitions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, make_random_text(1, 20_000)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id at all"),
    ]
    docs = make_df(spark, rows, "doc_id long, text string").withColumns(
        {"ids": F.lit(1), "part": F.lit("x")}
    )
    partitioned = docs.repartitionByRange(
        5, F.asc_nulls_last("doc_id")
    ).sortWithinPartitions(F.asc_nulls_last("doc_id"))
    pieces = pack_documents(
        partitioned, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2, length=1_000
    )
    assert_contiguous(collect_records(pieces), 1_000)
    assert "Exchange" not in get_physical_plan(pieces)

    sequences = collect_records(
        assemble_sequences(pieces, pad_id=0, length=1_000).orderBy("sequence_id")
    )
    token_stream = [
        token
        for sequence in sequences
        for token in ids_of(sequence["ids"])[: sequence["n_tokens"]]
    ]
    assert token_stream == [
        token
        for ids in reference_token_ids([text for _, text in rows])
        for token in (*ids, 2)
    ]
    assert [
        (boundary["doc_id"], boundary["offset"])
        for boundary in sequences[0]["boundaries"]
    ] == [(1, 0), (2, 1), (3, 2)]


@pytest.mark.parametrize(
    ("count", "last"), [(9, [2, 2, 2, 7, 7, 7]), (10, [2] * 4), (12, [2] * 6)]
)
def test_pads_last_sequence_unless_its_length_is_a_power_of_two(spark, count, last):
    pieces = pack_documents(
        make_docs_df(spark, [""] * count),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        length=6,
    )
    sequences = collect_sorted_tuples(
        assemble_sequences(pieces, pad_id=7, length=6), "sequence_id", "ids"
    )
    assert [ids_of(ids) for _, ids in sequences] == [[2] * 6, last]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            make_docs_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
        ).count()
        == 0
    )
