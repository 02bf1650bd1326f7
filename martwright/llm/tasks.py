"""Helpers for broadcasting small models to executors and processing text in size-bounded slices."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text a task processes at once. Kept small because intermediate arrays are a few dozen times larger.
SLICE_BYTES = 1 << 20
# Spark's default allows Arrow batches of up to 64 MB, which both the JVM and Python then hold off-heap.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and add this package to the workers' PYTHONPATH.

    This uses the package's path on the submitting machine. On a cluster, install it or use --py-files.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, so each Python worker receives it once."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def text_or_empty(text: Column | str) -> Column:
    """Return valid, non-null UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def long_array(values: Iterable[int]) -> Column:
    """Build a non-empty array literal. Values are passed as one string, because a JVM call per value is slow."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def slices(texts: pa.Array, target_bytes: int | None = None) -> Iterator[slice]:
    """Yield slices of whole texts of about ``target_bytes`` (default ``SLICE_BYTES``). Empty input yields one slice."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // (target_bytes or SLICE_BYTES)
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func``, usually a model method, to slices of a text column. Nulls are passed as empty strings."""
    broadcast_func = broadcast_model(SparkSession.active(), func)

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(texts[span]) for span in slices(texts)]
        )

    return apply_to_slices(text_or_empty(text))
