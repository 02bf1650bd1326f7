"""Base classes for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.sources.raw import SCHEMAS
from martwright.workspace import cached, materialize, short_lived_results


class StreamJob(ABC):
    """Incrementally updates the tables under ``output`` from a stream of the raw table ``source``.

    After a crash, Spark replays the unfinished batch. Every write carries the batch's tag, so tables
    that already committed the batch skip it and the others catch up. Each job needs its own ``output``.
    """

    source: str
    # Spark cannot prune columns through ``foreachBatch``, so each job lists the raw columns it reads.
    columns: Sequence[str] = ("*",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, whose micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's writer for any stream of raw rows, ready for a trigger and ``start()``."""
        writer = self.prepare(stream_df.select(*self.columns)).writeStream.outputMode(
            self.output_mode
        )
        return writer.option(
            "checkpointLocation", f"{self.output}/_progress"
        ).foreachBatch(self._handle)

    def follow(
        self, input_dir: str, files_per_batch: int | None = None
    ) -> DataStreamWriter:
        """Build the job's writer for the Parquet files that land in ``input_dir``."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).option(
            "recursiveFileLookup", True
        )
        # By default Spark ignores a file that is a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self.writer(reader.parquet(input_dir))

    def _settle(self, df: DataFrame) -> DataFrame:
        """Materialize batch rows and return them in the job's session, where adaptive execution is not disabled."""
        return materialize(df, session=self.spark)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results():
            self.apply(batch_df, f"batch-{batch_id}")


class StatefulStreamJob(StreamJob):
    """A job whose ``prepare`` runs a stateful aggregation, so each batch contains the updated groups."""

    output_mode = "update"

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # State advances only when a batch is fully evaluated, even if the tables have already committed it.
        # The first batch creates the tables, even if it is empty.
        with cached(batch_df):
            if batch_df.count() > 0 or batch_id == 0:
                super()._handle(batch_df, batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, however late its duplicates arrive.

    A streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregation combines them
    before the shuffle, and a row is new as long as all of its occurrences share one batch timestamp. There is
    no watermark, so the state retains every row; use the RocksDB state store to keep it on disk.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        stream_df.columns
    )
    return (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) as _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
