from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from martwright.workspace import (
    MIN_FILE_ROWS,
    materialize,
    materialize_narrow,
    materialize_result,
    get_shared_folder,
    short_lived_results,
    run_concurrently,
)
from tests.support.rows import collect_sorted_tuples


def test_materialize_computes_once_and_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5).withColumn("now", F.current_timestamp()))
    assert collect_sorted_tuples(df, "id", "now") == collect_sorted_tuples(
        df, "id", "now"
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


@pytest.mark.parametrize(
    ("rows", "files"), [(0, 1), (40, 1), (3 * MIN_FILE_ROWS + 1, 3)]
)
def test_materialize_narrow_preserves_parallelism_and_coalesces_output_files(
    spark, rows, files
):
    source_df = spark.range(0, rows, 1, 20).withColumn("task", F.spark_partition_id())
    materialized_df = materialize_narrow(source_df)
    assert len(materialized_df.inputFiles()) == files
    assert tuple(materialized_df.agg(F.count("*"), F.count_distinct("id")).first()) == (
        rows,
        rows,
    )
    assert materialized_df.select("task").distinct().count() == min(rows, 20)
    assert not source_df.storageLevel.useDisk


def test_short_lived_results_deletes_only_results_created_in_scope(spark):
    before_df = materialize(spark.range(1))
    with short_lived_results():
        scoped_df = materialize(before_df)
    after_df = materialize(before_df)
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_materialized_result_outlives_intermediate_tables(spark):
    assert collect_sorted_tuples(
        materialize_result(lambda: materialize(spark.range(1))), "id"
    ) == [(0,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
