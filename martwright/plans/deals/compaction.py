"""Compact the raw deals table by deduplicating rows that were re-extracted with identical content.

The rows to retain are selected using a SHA-256 hash of each row's content and its file location. The wide rows are
shuffled only once, directly into their output partitions. Each output file is written by its own task, so a larger
table needs more tasks but no more memory per task.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import utc_month
from martwright.plans.deals.staging import from_raw
from martwright.sources.raw import read_raw
from martwright.sources.tables import Table
from martwright.workspace import new_scratch_path

# Extraction metadata, excluded from the content hash.
_SYNC_COLUMNS = ["_airbyte_raw_id", "_airbyte_extracted_at", "_airbyte_generation_id"]
# Approximate maximum number of raw rows compacted into each file of a month. A task sorts them
# uncompressed, which takes about 50 MB per kilobyte of row size.
ROWS_PER_FILE = 50_000


def compact_raw_deals(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows by content, keeping the latest extraction so that the staging output is unchanged.

    ``raw_df`` must be read directly from Parquet files. Its columns are preserved; ``extracted_month``,
    ``first_extracted_at`` and ``copies`` are added.
    """
    content_columns = [
        column for column in raw_df.columns if column not in _SYNC_COLUMNS
    ]
    extracted_at = from_raw("airbyte_extracted_at")
    row_location = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    indexed_df = raw_df.select(
        "*",
        row_location.alias("_place"),
        utc_month(extracted_at).alias("extracted_month"),
    )

    latest = F.max(
        F.struct(extracted_at, "_airbyte_raw_id", "_place", "extracted_month")
    )
    summary_df = (
        indexed_df.groupBy(F.unhex(F.sha2(F.to_json(F.array(*content_columns)), 256)))
        .agg(
            latest.alias("latest"),
            F.min(extracted_at).alias("first_extracted_at"),
            F.count("*").alias("copies"),
        )
        .select(
            "latest._place",
            "latest.extracted_month",
            F.struct("first_extracted_at", "copies").alias("_summary"),
        )
    )
    files_per_month = _count_files_per_month(indexed_df)
    # Each summary sorts directly after the row to retain. Spark buffers a whole window partition, so each is limited
    # to those two rows. With the month as the first key, the partitioned write can reuse the same sort.
    row_window = Window.partitionBy("extracted_month", "_file", "_place").orderBy(
        F.isnotnull("_summary")
    )
    return (
        indexed_df.unionByName(summary_df, allowMissingColumns=True)
        .withColumn("_file", _assign_file_number(files_per_month))
        .repartitionById(max(sum(files_per_month.values()), 1), "_file")
        .withColumn("_summary", F.lead("_summary").over(row_window))
        .where("_summary is not null")
        .select(*raw_df.columns, "extracted_month", "_summary.*")
    )


def _extraction_month() -> Column:
    """Return the extraction month as a string. Null becomes an empty string because map keys cannot be null."""
    return F.concat_ws("", "extracted_month")


def _count_files_per_month(df: DataFrame) -> dict[str, int]:
    """Return the number of output files per month, largest month first. Collects only one row per month."""
    month_counts = df.groupBy(_extraction_month()).count().collect()
    return {
        month: math.ceil(count / ROWS_PER_FILE)
        for month, count in sorted(month_counts, key=lambda row: -row["count"])
    }


def _assign_file_number(files_per_month: dict[str, int]) -> Column:
    """Hash-partition each month's rows evenly across its files. File numbers are unique across months."""

    def lookup_by_month(values: list[int]) -> Column:
        entries = (
            F.lit(value) for entry in zip(files_per_month, values) for value in entry
        )
        return F.create_map(*entries).cast("map<string, int>")[_extraction_month()]

    file_counts = list(files_per_month.values())
    file_offset = lookup_by_month([0, *accumulate(file_counts)])
    return (
        file_offset + F.pmod(F.xxhash64("_place"), lookup_by_month(file_counts))
    ).cast("int")


def raw_deals_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compacted copy of the raw deals, partitioned by extraction month, and list the retained rows."""
    table = Table(
        spark,
        f"{output or new_scratch_path(spark)}/raw_deals_compacted",
        partition_by="extracted_month",
    )
    table.replace(compact_raw_deals(read_raw(spark, data_dir, "raw_deals")))
    return table.read().select(
        *(
            from_raw(name).alias(name)
            for name in ("airbyte_raw_id", "deal_id", "airbyte_extracted_at")
        ),
        "extracted_month",
        "first_extracted_at",
        "copies",
    )
