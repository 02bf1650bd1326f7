"""Read the tables in a corpus directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.raw import raw_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(raw_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from all training. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
