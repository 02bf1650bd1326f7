"""Read raw API responses stored as one JSON document per file.

Each source has its own directory, and each file is named after the run that fetched it::

    primary/2026-05-01.json       a 'list' payload
    fallback/2026-05-01.json      an 'object' payload, used only if the run has no valid primary file
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DocumentSource(NamedTuple):
    """A source's expected payload shape and the directory that holds its responses."""

    shape: str
    folder: str


def read_documents(spark: SparkSession, sources: Sequence[DocumentSource]) -> DataFrame:
    """Read the files of ``sources``, given in priority order, into the ``product_responses`` schema.

    Each file is one response, timestamped with its modification time. The body is validated downstream.
    """

    def read_source(rank: int, source: DocumentSource) -> DataFrame:
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.json")
            .load(source.folder)
        )
        return files_df.select(
            F.xxhash64(F.lit(rank), "path").alias("response_id"),
            F.regexp_extract("path", r"([^/]*)\.json\z", 1).alias("run_id"),
            F.lit(rank).alias("source_rank"),
            F.lit(source.shape).alias("payload_shape"),
            F.col("modificationTime").alias("requested_at"),
            F.col("modificationTime").alias("received_at"),
            F.lit(200).alias("http_status"),
            F.col("content").cast("string").alias("body"),
        )

    return reduce(
        DataFrame.unionByName,
        (read_source(rank, source) for rank, source in enumerate(sources, start=1)),
    )
