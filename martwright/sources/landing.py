"""Detect new rows in a raw table from file metadata rather than from row timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_landed_files(raw_df: DataFrame) -> DataFrame:
    """Return the path, size and modification time of each source file. ``raw_df`` must be a direct file scan."""
    return raw_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()


def filter_to_new_files(
    raw_df: DataFrame, files_df: DataFrame, loaded_files_df: DataFrame
) -> DataFrame:
    """Return a superset of the rows in files not yet loaded. Files older than all of those are not opened."""
    min_modified_micros = (
        files_df.subtract(loaded_files_df)
        .agg(F.unix_micros(F.min("file_modification_time")))
        .first()[0]
    )
    if min_modified_micros is None:
        return raw_df.limit(0)
    return raw_df.where(
        F.col("_metadata.file_modification_time")
        >= F.timestamp_micros(F.lit(min_modified_micros))
    )
