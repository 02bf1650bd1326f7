import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm.queries import shard_manifest
from martwright.llm.sharding import assign_shards, write_shards
from martwright.llm.tables import read_table
from tests.llm.support import make_docs_df
from tests.support.rows import collect_by_key, make_df, collect_sorted_tuples


def assert_contiguous(manifest) -> None:
    for _, slots in manifest.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_sample_shards_are_balanced_homogeneous_and_colocate_duplicates(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    docs = read_table(spark, data_dir, "documents").toArrow().to_pandas()
    manifest = (
        shard_manifest(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(docs, on="doc_id", validate="1:1")
    )
    assert len(manifest) == len(docs)
    assert list(manifest["size"]) == [len(text.encode()) + 16 for text in manifest.text]
    assert list(manifest.text_crc32) == [
        zlib.crc32(text.encode()) for text in manifest.text
    ]
    assert_contiguous(manifest)

    shards = manifest.groupby("shard")
    assert dict(shards["size"].sum()) == pytest.approx(
        dict.fromkeys(range(40), manifest["size"].sum() / 40), rel=0.05
    )
    assert shards.lang.nunique().mean() < docs.lang.nunique() / 2
    assert manifest.groupby("text").shard.nunique().max() == 1


def test_splits_large_duplicate_group_to_meet_target_bytes(spark, huge):
    texts = ["same" if i % 3 == 0 else f"{i:04d}" for i in range(3_000)]
    docs = make_docs_df(spark, texts).withColumn("source", F.lit("only"))
    manifest = (
        assign_shards(docs, ["source"], target_bytes=12_000).toArrow().to_pandas()
    )
    assert dict(manifest.groupby("shard")["size"].sum()) == pytest.approx(
        dict.fromkeys(range(5), 12_000), rel=0.02
    )
    assert_contiguous(manifest)


def test_splits_at_weighted_median_of_widest_dimension(spark, output):
    rows = [
        (1, "a" * 44, "x", 1),
        (2, "bbbb", "x", 2),
        (3, "cccc", "x", 3),
        (4, "dddd", "x", 4),
    ]
    docs = make_df(spark, rows, "doc_id long, text string, constant string, year int")
    manifest = assign_shards(docs, ["constant", "year"], shards=2)
    assert collect_by_key(manifest, "doc_id", "shard") == {1: 0, 2: 1, 3: 1, 4: 1}
    write_shards(docs, manifest, output)
    assert [row.slot for row in spark.read.parquet(f"{output}/shard=1").collect()] == [
        0,
        1,
        2,
    ]


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (1, None, None, None),
        (2, "", "a", math.nan),
        (None, "é" * 500_000, "b", -math.inf),
    ]
    rows += [(3, "x", "a", -2.0)] * 2
    docs = make_df(spark, rows, "doc_id long, text string, shard string, size double")
    manifest = assign_shards(docs, ["shard", "size"], shards=8)
    assert collect_sorted_tuples(manifest, "doc_id", "size") == [
        (None, 1_000_016),
        (1, 16),
        (2, 16),
        (3, 17),
        (3, 17),
    ]
    assert manifest.where("shard between 0 and 7").count() == 5
    assert_contiguous(manifest.toArrow().to_pandas())
    assert assign_shards(docs.limit(0), ["shard"], shards=8).count() == 0


def test_writes_rows_with_null_and_duplicate_ids_exactly_once(
    spark, output, either_size
):
    rows = [
        (None, "no id", "a"),
        (None, None, "a"),
        (1, "one", "a"),
        (1, "same id", "b"),
        (2, "two", "b"),
    ]
    rows += [(3, "repeat", "a")] * 300 + [(3, "repeat", "b")]
    docs = make_df(spark, rows, "doc_id long, text string, size string").withColumn(
        "slot", F.lit("stale")
    )
    manifest = assign_shards(docs, ["size"], shards=2)
    write_shards(docs, manifest, output)
    written = spark.read.parquet(output)
    assert Counter(collect_sorted_tuples(written, "doc_id", "text", "size")) == Counter(
        rows
    )
    assert collect_sorted_tuples(
        written, "shard", "slot", "doc_id"
    ) == collect_sorted_tuples(manifest, "shard", "slot", "doc_id")


def test_empty_input_writes_no_shards(spark, output):
    docs = make_docs_df(spark, [])
    write_shards(docs, assign_shards(docs, ["doc_id"], shards=2), output)
    assert spark.read.schema(docs.schema).parquet(output).isEmpty()


@pytest.mark.parametrize("size", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_valid_sizing_option(spark, size):
    with pytest.raises(ValueError):
        assign_shards(make_docs_df(spark, []), ["doc_id"], **size)
