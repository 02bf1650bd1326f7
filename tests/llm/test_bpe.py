import itertools
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martwright.llm import bpe
from martwright.llm.arrays import Ragged
from martwright.llm.bpe import (
    END_ID,
    END_OF_TEXT,
    ByteBpe,
    StreamDecoder,
    StreamEncoder,
    decode,
    encode,
)
from martwright.llm.merges import (
    MergeTable,
    parse_merge_pairs,
    compute_lookahead_bytes,
    resolve_tokenizer_path,
)
from martwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trips
from tests.llm.support import make_random_text, make_edge_case_texts
from tests.support.rows import collect_by_key, evaluate_column_function


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


def encode_reference_bytes(
    reference_tokenizer: Tokenizer, texts: list[str]
) -> list[bytes]:
    return [
        np.array(encoding.ids, "<u4").tobytes()
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]


def test_sample_corpus_matches_reference_encoding_and_round_trips(
    spark, corpus, documents, library
):
    expected = {
        doc["doc_id"]: (
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )
        for doc, ids in zip(
            documents,
            encode_reference_bytes(library, [doc["text"] for doc in documents]),
        )
    }
    assert (
        collect_by_key(
            token_round_trips(spark, corpus),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


@pytest.mark.parametrize(("window", "count"), [(1, 30), (37, 600), (1 << 20, 20_000)])
def test_edge_cases_match_reference_encoding_across_window_sizes(
    tokenizer, library, monkeypatch, window, count
):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", window)
    texts = make_edge_case_texts(count)
    assert tokenizer.encode_texts(
        pa.array(texts)
    ).to_pylist() == encode_reference_bytes(library, texts)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123", "-=.'", " ", " \n\u3000", "é語я𐐀"]
)
def test_long_pretoken_is_encoded_in_constant_memory(tokenizer, library, alphabet):
    text = (
        "".join(random.Random(1).choices(alphabet, k=4 * tokenizer.lookahead))
        + "'s end"
    )
    stream = text.encode() + END_OF_TEXT
    encoder = StreamEncoder(tokenizer)
    ids = []
    chunk_size = len(stream) // 9
    for start in range(0, len(stream), chunk_size):
        ids += encoder.feed(stream[start : start + chunk_size]).tolist()
        assert len(encoder.pending) <= tokenizer.lookahead + 200
    assert ids == [*library.encode(text, add_special_tokens=False).ids, END_ID]


def test_lookahead_is_sufficient_for_random_merges_and_required_for_chained_merges():
    def tokenize(merges: list[tuple[str, str]], texts: list[str]) -> list[list[str]]:
        vocab = list(dict.fromkeys([*"abcde", *map("".join, merges)]))
        merge_table = MergeTable(
            {token: token_id for token_id, token in enumerate(vocab)}, merges
        )
        text_bytes = Ragged.from_binary(pa.array(texts))
        merged = merge_table.apply(
            Ragged(text_bytes.values - ord("a"), text_bytes.bounds)
        )
        return [
            [vocab[token_id] for token_id in row]
            for row in np.split(merged.values, merged.bounds[1:-1])
        ]

    chained_merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert tokenize(chained_merges, ["abcd", "abcde"]) == [
        ["ab", "cd"],
        ["a", "bc", "de"],
    ]
    assert compute_lookahead_bytes(chained_merges) == 4

    rng = random.Random(1)
    for _ in range(100):
        known_tokens, merges = [*"abc"], []
        for pair in (tuple(rng.choices(known_tokens, k=2)) for _ in range(8)):
            if "".join(pair) not in known_tokens:
                merges.append(pair)
                known_tokens.append("".join(pair))
        texts = ["".join(rng.choices(known_tokens, k=60)) for _ in range(30)]
        for prefix_tokens, full_tokens in zip(
            tokenize(merges, [text[:40] for text in texts]), tokenize(merges, texts)
        ):
            num_stable = sum(
                end <= 40 - compute_lookahead_bytes(merges)
                for end in itertools.accumulate(map(len, prefix_tokens))
            )
            assert prefix_tokens[:num_stable] == full_tokens[:num_stable]


def test_incremental_decoding_matches_reference_for_random_ids(tokenizer, library):
    rng = random.Random(1)
    decoder = StreamDecoder(tokenizer)
    for _ in range(2_000):
        ids = [
            rng.choice(rng.choice([range(256), range(94, 188), range(50_250, 50_260)]))
            for _ in range(8)
        ]
        text = (
            "".join(decoder.feed(np.array([token_id])) for token_id in ids)
            + decoder.finish()
        )
        assert text == library.decode(ids, skip_special_tokens=False)


def test_column_functions_handle_null_empty_duplicate_and_long_texts(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    texts = [None, "", "same", "same", make_random_text(1, 400_000)]
    decoded = evaluate_column_function(
        spark, lambda text: decode(encode(text, path), path), texts, "string"
    )
    assert decoded == [text or "" for text in texts]
    assert evaluate_column_function(
        spark, lambda ids: decode(ids, path), [None], "binary"
    ) == [""]
    assert (
        evaluate_column_function(spark, lambda text: encode(text, path), [], "string")
        == []
    )


def test_rejects_non_streamable_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="before the merge"):
        parse_merge_pairs({"merges": [["ab", "c"], ["a", "b"]]})
