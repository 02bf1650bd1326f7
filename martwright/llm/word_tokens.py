"""Compute the same token ids as the tokenizers library, several times faster for vocabularies with end-of-word suffixes."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martwright.llm.arrays import Ragged, lengths_to_offsets, split_words
from martwright.llm.merges import ID_TYPE, MergeTable, byte_alphabet, parse_merge_pairs

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Vectorized BPE takes one pass per merge in the longest word, so the library is faster above this many bytes.
_MAX_BULK_WORD_LENGTH = 100
# Preprocessing steps of a tokenizer that lowercases text, drops whitespace and merges within runs of letters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class TextTokenizer:
    """Encodes whole texts with the library and any tokenizer file, without special tokens, truncation or padding."""

    def __init__(self, config: dict):
        self._library = Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )

    def encode(self, texts: pa.Array) -> Ragged:
        ids = (
            self._library.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        id_lists = pa.array(ids, pa.large_list(pa.uint32()))
        return Ragged(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())


class WordTokenizer(TextTokenizer):
    """Encodes each distinct word once, using vectorized BPE for its Latin prefix and the library for the rest."""

    def __init__(self, config: dict):
        super().__init__(config)
        model = config["model"]
        self._merges = MergeTable(model["vocab"], parse_merge_pairs(model))
        self._inner_ids, self._final_ids = (
            np.array(
                [model["vocab"][character + suffix] for character in byte_alphabet()],
                ID_TYPE,
            )
            for suffix in ("", model["end_of_word_suffix"])
        )

    def encode(self, texts: pa.Array) -> Ragged:
        distinct_words, words = split_words(texts, pc.ascii_split_whitespace)
        prefixes, suffixes = (
            part.dictionary_encode() for part in _split_latin_prefixes(distinct_words)
        )
        prefix_ids, suffix_ids = self._encode_letters(
            prefixes.dictionary
        ), super().encode(suffixes.dictionary)
        part_ids = Ragged(
            np.append(prefix_ids.values, suffix_ids.values),
            lengths_to_offsets(np.append(prefix_ids.lengths, suffix_ids.lengths)),
        )
        parts = np.column_stack(
            [
                prefixes.indices.to_numpy(),
                len(prefixes.dictionary) + suffixes.indices.to_numpy(),
            ]
        )
        return words.expand(
            Ragged(parts.ravel(), 2 * np.arange(len(distinct_words) + 1)).expand(
                part_ids
            )
        )

    def _encode_letters(self, letter_runs: pa.Array) -> Ragged:
        data = Ragged.from_binary(letter_runs)
        symbols = self._inner_ids[data.values]
        last_indices = data.bounds[1:][data.lengths > 0] - 1
        symbols[last_indices] = self._final_ids[data.values[last_indices]]
        return self._merges.apply(Ragged(symbols, data.bounds))


def load_tokenizer(path: str) -> TextTokenizer:
    """Load a tokenizer file, choosing the fastest implementation that produces the same ids as the library."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    model = config["model"]
    has_unsupported_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    supports_fast_path = (
        steps == _WORD_NORMALIZERS
        and model.get("end_of_word_suffix")
        and not has_unsupported_options
    )
    return WordTokenizer(config) if supports_fast_path else TextTokenizer(config)


def _split_latin_prefixes(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split off and lowercase each word's Latin prefix, if it is guaranteed to be a complete run of letters."""
    data = Ragged.from_binary(words)
    suffix_bytes = pc.binary_length(pc.utf8_ltrim(words, _LATIN_LETTERS)).to_numpy()
    split_offsets = data.bounds[1:] - suffix_bytes
    # A non-ASCII character may be another letter, or a combining accent on the previous one.
    may_continue = (suffix_bytes > 0) & (
        np.append(data.values, np.uint8(0))[split_offsets] >= 0x80
    )
    split_offsets = np.where(
        may_continue | (data.lengths > _MAX_BULK_WORD_LENGTH),
        data.bounds[:-1],
        split_offsets,
    )
    parts = (
        Ragged(
            data.values, np.append(0, np.column_stack([split_offsets, data.bounds[1:]]))
        )
        .to_binary()
        .view(pa.string())
    )
    prefix_indices = 2 * np.arange(len(words))
    return pc.utf8_lower(parts.take(prefix_indices)), parts.take(prefix_indices + 1)
