"""Replay a stored raw table through a streaming job, in several micro-batches and across a restart."""

import math
import time
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.sources.files import Folder
from martwright.sources.raw import raw_path, read_raw
from martwright.streaming.job import StreamJob
from martwright.workspace import new_scratch_path

DEFAULT_NUM_BATCHES = 3
# When a table must be repartitioned, each batch gets one extra file per this many bytes of table size.
_BYTES_PER_SPLIT = 2 * 2**20
# A query that is idle and has completed no batch after this timeout is assumed to have no input.
_IDLE_SECONDS = 30


def run_available(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_one_batch(writer: DataStreamWriter) -> None:
    """Process the next micro-batch, then stop.

    Spark's run-once trigger would ignore the batch size. With a very long trigger interval, the first batch
    starts immediately, and the query is stopped when it reports that batch's progress.
    """
    query = writer.trigger(processingTime="36500 days").start()
    deadline = time.monotonic() + _IDLE_SECONDS
    try:
        while not query.awaitTermination(0.02) and query.lastProgress is None:
            if time.monotonic() > deadline and not query.status["isTriggerActive"]:
                break
    finally:
        query.stop()


def replay(
    job: StreamJob, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream the job's raw table, restarting after the first batch, and return the job's result.

    Source files are streamed directly. The table is repartitioned first only if it has fewer files than batches.
    """
    source_path = raw_path(data_dir, job.source)
    raw_df = read_raw(job.spark, data_dir, job.source)
    num_files = len(raw_df.inputFiles())
    if num_files < num_batches:
        num_splits = 1 + Folder(job.spark, source_path).size() // _BYTES_PER_SPLIT
        num_files = num_batches * min(
            num_splits, job.spark.sparkContext.defaultParallelism
        )
        source_path = new_scratch_path(job.spark)
        raw_df.select(*job.columns).repartition(num_files).write.parquet(source_path)
    writer = job.follow(source_path, math.ceil(num_files / num_batches))
    run_one_batch(writer)
    run_available(writer)
    return job.read()


def replay_in_order(
    job: StreamJob,
    data_dir: str,
    arrived_at: Column,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the job's raw table in arrival-time order, restarting the job for each batch.

    Source files have no ordering guarantee, so the rows are rewritten one time range at a time. Rows with a
    null arrival time go in the first batch.
    """
    raw_df = read_raw(job.spark, data_dir, job.source)
    epoch_seconds = F.unix_seconds(arrived_at)
    quantiles = raw_df.select(epoch_seconds.alias("at")).approxQuantile(
        "at", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    bounds = [-math.inf, *sorted(set(quantiles)), math.inf]
    arrival_time = F.coalesce(epoch_seconds, F.lit(-math.inf))
    source_path = new_scratch_path(job.spark)
    for start, end in pairwise(bounds):
        raw_df.where((arrival_time >= start) & (arrival_time < end)).select(
            *job.columns
        ).write.mode("append").parquet(source_path)
        run_available(job.follow(source_path))
    return job.read()
