"""Pack documents into fixed-length sequences by concatenating and chunking their tokens.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum over the partition
totals converts these to offsets in a global token stream, which the second pass splits into sequences.
Tokens are never shuffled, and only one count per partition is collected to the driver.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import Ragged
from martwright.llm.merges import ID_BYTES
from martwright.llm.tasks import long_array, broadcast_model, slices, text_or_empty
from martwright.llm.word_tokens import load_tokenizer
from martwright.workspace import materialize

SEQUENCE_LENGTH = 4096


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and split them at sequence boundaries, producing one row per piece.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and the piece's ``ids`` as little-endian unsigned 32-bit integers.
    Each document is followed by ``end_id``, and all sequences but the last are full.

    Documents are packed in partition and row order, so sort or shuffle them first to control the order.
    A null or empty text yields only ``end_id``, and a long one spans as many sequences as it needs. Every row is
    packed, even if its id is null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("A sequence needs room for at least one token")
    # Materialize to keep the offsets stable, since a retried task may see its rows in a different order.
    tokenized_df = materialize(_tokenize(docs, tokenizer_path, end_id))
    totals = dict(tokenized_df.groupBy("part").sum("doc_tokens").collect())
    partition_offsets = accumulate(
        (totals.get(part, 0) for part in range(max(totals, default=0))), initial=0
    )

    offsets_df = tokenized_df.withColumn(
        "begin", long_array(partition_offsets)[F.col("part")] + F.col("place")
    )
    sequence_ids = F.expr(
        f"sequence(begin div {length}, (begin + doc_tokens - 1) div {length})"
    )
    sequence_begin = F.col("sequence_id") * length
    piece_begin = F.greatest("begin", sequence_begin)
    start = piece_begin - F.col("begin")
    size = (
        F.least(F.col("begin") + F.col("doc_tokens"), sequence_begin + length)
        - piece_begin
    )
    return offsets_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_begin - sequence_begin).alias("offset"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into training rows of ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``.

    A short sequence is padded to ``length`` with ``pad_id``, unless its token count is a power of two. A sequence
    has at most ``length`` pieces, so group sizes are bounded.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length.cast("int")
        )
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    boundaries = F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
        "boundaries"
    )
    return sequences_df.select(
        "sequence_id", "n_tokens", boundaries, F.concat(ids, padding).alias("ids")
    )


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    tokenizer_bc = broadcast_model(docs.sparkSession, load_tokenizer(tokenizer_path))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for rows in (
            batch[span] for batch in batches for span in slices(batch["text"])
        ):
            tokens = tokenizer_bc.value.encode(rows["text"])
            ids = Ragged(
                np.insert(tokens.values, tokens.bounds[1:], end_id),
                tokens.bounds + np.arange(len(rows) + 1),
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "part": np.full(len(rows), partition_id, np.int32),
                    "place": token_offset + ids.bounds[:-1],
                    "doc_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )
            token_offset += len(ids.values)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, part int, place long, doc_tokens long, ids binary",
    )
