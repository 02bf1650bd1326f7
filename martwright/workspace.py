"""Scratch folders on shared storage, and helpers for materializing and caching intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import Folder

# Below this many narrow rows, the overhead of creating and opening a file outweighs the cost of its data.
MIN_FILE_ROWS = 25_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    return f"{get_shared_folder(spark)}/martwright/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


class _ScratchFolder(Folder):
    """A folder that generates its own unique path. Only folders of this type are ever deleted."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark))

    def remove(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)


# The folders that ``materialize`` has created inside the current ``short_lived_results`` block.
_scoped_scratch_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "short_lived", default=None
)


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back, using ``session`` if given.

    Unlike a cache, the files survive executor loss, and each reader scans only the columns it needs.
    """
    spark = session or rows.sparkSession
    folder = _ScratchFolder(spark)
    rows.write.parquet(folder.path, partitionBy=partition_by)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as keys and counts, without writing many small files.

    Rows are computed at full parallelism, then coalesced into files averaging at least ``MIN_FILE_ROWS`` rows.
    """
    with cached(rows, StorageLevel.DISK_ONLY) as cached_df:
        return materialize(
            cached_df.coalesce(max(cached_df.count() // MIN_FILE_ROWS, 1))
        )


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so that streams do not accumulate scratch files."""
    scratch_folders: list[_ScratchFolder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize_result(
    compute_fn: Callable[[], DataFrame],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete any intermediate results it materialized."""
    outer_context = copy_context()
    with short_lived_results():
        return outer_context.run(materialize_fn, compute_fn())


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
