"""Streaming byte-level BPE encoder and decoder that match the output of the tokenizers library.

Each task feeds its texts to the encoder as a single byte stream in fixed-size windows. The encoder emits each
token as soon as no further input can change it, and buffers at most the merge list's lookahead between
windows, regardless of text or word length. The decoder buffers at most one incomplete character.

Token IDs are packed into binary values as little-endian uint32. The column functions work row by row without
a shuffle, so they are unaffected by duplicate rows, other columns and empty tables.
"""

import codecs
import json
import re
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from martwright.llm.arrays import Ragged
from martwright.llm.merges import (
    ID_BYTES,
    ID_TYPE,
    MergeTable,
    byte_alphabet,
    parse_merge_pairs,
    compute_lookahead_bytes,
)
from martwright.llm.tasks import map_texts, broadcast_model

WINDOW_BYTES = 1 << 20
WINDOW_IDS = 1 << 16

# Stream delimiters: each text ends with a byte that is invalid in UTF-8, and its tokens with an ID no vocabulary uses.
END_OF_TEXT = b"\xff"
END_ID = 0xFFFFFFFF

# Merges stay within a piece (pre-token): an English contraction, or a run of one character class plus a leading space.
_OTHER, _LETTER, _NUMBER, _SPACE, _SPECIAL = range(5)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Whether a piece starts at a character is determined by that character and the next two.
_SPLIT_LOOKAHEAD_BYTES = 12


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode the full text as token IDs, treating null as empty. Special tokens are recognized but never added."""
    return map_texts(text, ByteBpe.from_file(tokenizer_path).encode_texts, "binary")


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode token IDs to text, treating null as empty. Unknown IDs are skipped and invalid UTF-8 becomes U+FFFD."""
    tokenizer = broadcast_model(
        SparkSession.active(), ByteBpe.from_file(tokenizer_path)
    )

    @F.arrow_udf("string")
    def decode_ids(rows: pa.Array) -> pa.Array:
        return tokenizer.value.decode_ids(rows)

    return decode_ids(F.coalesce(ids, F.lit(b"")))


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
    return map_texts(
        text, ByteBpe.from_file(tokenizer_path).round_trip, "ids binary, decoded string"
    )


def count_ids(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("long")


class ByteBpe:
    """A byte-level BPE tokenizer and its lookup tables. Normalizers are not supported."""

    def __init__(self, config: dict):
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merge_pairs = parse_merge_pairs(config["model"])
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._specials = added_tokens | {END_OF_TEXT: END_ID}
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
        )
        self._kinds = _build_char_class_table()
        self._merges = MergeTable(vocab, merge_pairs)
        self._byte_ids = np.array([vocab[char] for char in byte_alphabet()], ID_TYPE)

        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        id_to_bytes = {token_id: content for content, token_id in added_tokens.items()}
        id_to_bytes |= {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocab.items()
            if i not in id_to_bytes
        }
        # All out-of-range IDs map to the last entry, which is empty.
        self._spellings = np.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            object,
        )
        self._widths = np.array([len(token_bytes) for token_bytes in self._spellings])

        self.split_lookahead = max(map(len, self._specials)) + _SPLIT_LOOKAHEAD_BYTES
        self.lookahead = max(compute_lookahead_bytes(merge_pairs), self.split_lookahead)

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        data = Ragged.from_binary(texts)
        # Offsets of the end-of-text delimiters in the stream, which is only materialized one window at a time.
        delimiter_offsets = data.bounds[1:] + np.arange(len(texts))
        encoder = StreamEncoder(self)
        id_chunks = [np.empty(0, ID_TYPE)]
        for start in range(0, len(data.values) + len(texts), WINDOW_BYTES):
            start_row, end_row = np.searchsorted(
                delimiter_offsets, [start, start + WINDOW_BYTES]
            )
            window = data.values[start - start_row : start + WINDOW_BYTES - end_row]
            ends = data.bounds[start_row + 1 : end_row + 1] - (start - start_row)
            id_chunks.append(
                encoder.feed(np.insert(window, ends, END_OF_TEXT[0]).tobytes())
            )
        ids = np.concatenate(id_chunks)
        ends = np.flatnonzero(ids == END_ID) - np.arange(len(texts))
        return Ragged(ids[ids != END_ID], np.append(0, ends)).to_binary()

    def decode_ids(self, rows: pa.Array) -> pa.Array:
        def decode_row(ids: np.ndarray) -> str:
            parts = [
                decoder.feed(ids[start : start + WINDOW_IDS])
                for start in range(0, len(ids), WINDOW_IDS)
            ]
            return "".join(parts) + decoder.finish()

        decoder = StreamDecoder(self)
        return pa.array(
            [decode_row(np.frombuffer(row, ID_TYPE)) for row in rows.to_pylist()],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_ids(ids)], ["ids", "decoded"]
        )

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(self._spellings.take(ids, mode="clip").tolist())

    def widths(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte length of each token in the stream."""
        return self._widths.take(ids, mode="clip") + (ids == END_ID)

    def piece_starts(self, stream: bytes) -> np.ndarray:
        """Return the start offset of each piece. Only those in the last ``split_lookahead`` bytes are provisional."""
        data = np.frombuffer(stream, np.uint8)
        classes = self._byte_kinds(data)
        special_spans = [
            match.span() for match in self._special_pattern.finditer(stream)
        ]
        for start, end in special_spans:
            classes[start:end] = _SPECIAL

        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = classes[1:] != classes[:-1]
        is_start[[start for start, _ in special_spans]] = True
        # Split off the last whitespace character before a word. If it is an ASCII space, attach it to the word.
        last_space = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
        is_start[last_space + 1] = data[last_space] != ord(" ")
        for _ in range(2):
            last_space -= (last_space > 0) & _is_continuation_byte(data[last_space])
        is_start[last_space] = True
        for match in _CONTRACTION.finditer(stream):
            start, end = match.span()
            if is_start[start] and _SPECIAL not in classes[start:end]:
                is_start[start + 1], is_start[end] = False, True
        return np.flatnonzero(is_start[:-1])

    def tokenize(self, pieces: Ragged) -> np.ndarray:
        """Return the token IDs of consecutive pieces, applying merges once per distinct piece."""
        encoded = pieces.to_binary().dictionary_encode()
        distinct = Ragged.from_binary(encoded.dictionary)
        merged = self._merges.apply(
            Ragged(self._byte_ids[distinct.values], distinct.bounds)
        )
        # Append the special tokens to the lookup table and map matching pieces to those rows.
        lookup = Ragged(
            np.append(merged.values, np.array(list(self._specials.values()), ID_TYPE)),
            np.append(
                merged.bounds, len(merged.values) + 1 + np.arange(len(self._specials))
            ),
        )
        special_idx = (
            pc.index_in(encoded.dictionary, pa.array(list(self._specials)))
            .fill_null(-1)
            .to_numpy()
        )
        row_idx = np.where(
            special_idx < 0, np.arange(len(special_idx)), len(special_idx) + special_idx
        )
        return lookup.take(row_idx[encoded.indices.to_numpy()]).values

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = self._kinds[data]
        lead_offsets = np.flatnonzero(data >= 0xC0)
        for width in (2, 3, 4):
            payload_bits = 7 - width
            starts = lead_offsets[
                data[lead_offsets] >> payload_bits == (2 << width) - 2
            ]
            indices = np.minimum(starts[:, None] + np.arange(width), len(data) - 1)
            payloads = data[indices] & np.array(
                [(1 << payload_bits) - 1] + [0x3F] * (width - 1)
            )
            classes[indices] = self._kinds.take(
                payloads @ 64 ** np.arange(width)[::-1], mode="clip"
            )[:, None]
        # A stream only resumes mid-character far from the end of a piece, so the next character has the same class.
        first_char_offset = np.argmin(_is_continuation_byte(data[:4]))
        classes[:first_char_offset] = classes[first_char_offset]
        return classes


class StreamEncoder:
    """Incremental encoder for arbitrarily chunked UTF-8. ``END_OF_TEXT`` flushes a text and emits ``END_ID``."""

    def __init__(self, tokenizer: ByteBpe):
        self._tokenizer = tokenizer
        self.pending = b""

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume a chunk and return the newly stable tokens: those in complete pieces or outside the lookahead."""
        tokenizer = self._tokenizer
        stream = self.pending = self.pending + chunk
        flush_end = stream.rfind(END_OF_TEXT) + 1
        split_end = max(flush_end, len(stream) - tokenizer.split_lookahead)
        if not split_end:
            return np.empty(0, ID_TYPE)

        starts = tokenizer.piece_starts(stream)
        starts = starts[starts < split_end]
        ids = tokenizer.tokenize(
            Ragged(
                np.frombuffer(stream, np.uint8, split_end), np.append(starts, split_end)
            )
        )
        ends = np.cumsum(tokenizer.widths(ids))
        num_stable = np.searchsorted(
            ends,
            max(flush_end, starts[-1], split_end - tokenizer.lookahead),
            side="right",
        )
        if num_stable:
            self.pending = stream[ends[num_stable - 1] :]
        return ids[:num_stable]


class StreamDecoder:
    """Incremental decoder for arbitrarily chunked token IDs. A character spanning tokens is emitted once complete."""

    def __init__(self, tokenizer: ByteBpe):
        self._tokenizer = tokenizer
        self.pending = b""

    def feed(self, ids: np.ndarray) -> str:
        data = self.pending + self._tokenizer.spell(ids)
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer at the end of a text, replacing an incomplete character with U+FFFD."""
        remaining, self.pending = self.pending, b""
        return remaining.decode(errors="replace")


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, using the tokenizers library so the Unicode versions match."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE") or any(
        unsupported_options
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be streamed")
