import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.sources.tables import (
    KeyedTable,
    Table,
    list_published_tables,
    read_table,
)
from tests.support.faults import InjectedError, failing_commits
from tests.support.rows import collect_by_key, make_df, collect_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_tuples(df, "id")]


@pytest.fixture
def table(spark, output):
    return Table(spark, f"{output}/numbers")


def test_table_exists_after_first_commit_even_if_empty(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(0))
    assert table.exists() and ids(table.read()) == []


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 as id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])
    assert len(table.unused_folders()) == 1


def test_uncommitted_rows_are_not_visible(spark, table):
    table.replace(spark.range(1))
    with failing_commits("numbers"), pytest.raises(InjectedError):
        table.append(spark.range(5))
    assert ids(Table(spark, table.folder.path).read()) == [0]


def test_skips_write_with_same_tag_as_last_commit(spark, table):
    for tag in ("first", "first", "second", None, None):
        table.append(spark.range(1), tag)
    assert ids(table.read()) == [0] * 4


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    class ConflictingTable(Table):
        def _write(self, df, name):
            table.append(spark.range(1))
            return super()._write(df, name)

    with pytest.raises(FileExistsError):
        ConflictingTable(spark, table.folder.path).append(spark.range(5))
    assert ids(table.read()) == [0]


def test_replaces_only_specified_partitions(spark, output):
    def make_monthly_df(note: str, *months: date | None):
        return make_df(
            spark, [(month, note) for month in months], "month date, note string"
        )

    table = Table(spark, output, partition_by="month")
    table.replace(make_monthly_df("old", JANUARY, FEBRUARY, None))
    table.replace_partitions(make_monthly_df("new", FEBRUARY, MARCH))
    assert table.read().columns == ["month", "note"]
    assert collect_by_key(table.read(), "month", "note") == {
        None: "old",
        JANUARY: "old",
        FEBRUARY: "new",
        MARCH: "new",
    }

    table.replace_partitions(
        make_monthly_df("newer", MARCH), emptied=[None, JANUARY, MARCH]
    )
    assert collect_by_key(table.read(), "month", "note") == {
        FEBRUARY: "new",
        MARCH: "newer",
    }
    assert sorted(table.partition_values()) == ["2026-02-01", "2026-03-01"]


@pytest.mark.parametrize(
    "untouched_keys", [0, 20_000], ids=["folded_into_base", "folded_beside_base"]
)
def test_upsert_replaces_all_rows_for_matching_keys(spark, output, untouched_keys):
    def to_pairs(values_by_key: dict) -> set[tuple]:
        return {
            (key, value) for key, values in values_by_key.items() for value in values
        }

    table = KeyedTable(spark, output, ["key"], max_upserts=2)
    table.upsert(
        spark.range(untouched_keys).select(
            (F.col("id") + 100).alias("key"), F.xxhash64("id").alias("value")
        )
    )
    rng, expected = random.Random(1), {}
    for _ in range(5):
        batch = {
            key: rng.sample(range(1_000), rng.randint(1, 3))
            for key in rng.sample([None, 1, 2, 3, 4], 3)
        }
        table.upsert(
            make_df(spark, to_pairs(batch), "key bigint, value bigint").coalesce(1)
        )
        replaced = {key: expected[key] for key in batch if key in expected}
        assert set(
            collect_sorted_tuples(table.last_replaced(), "key", "value")
        ) == to_pairs(replaced)
        expected |= batch
        assert set(
            collect_sorted_tuples(
                table.read().where("key is null or key < 100"), "key", "value"
            )
        ) == to_pairs(expected)

    assert table.read().count() == len(to_pairs(expected)) + untouched_keys
    assert len(table.latest().parts) <= 3
    assert table.latest().parts[0].startswith("write=00000001") == (untouched_keys > 0)


def test_reads_any_published_table_by_path(spark, output):
    keyed_table = KeyedTable(spark, f"{output}/keyed", ["id"])
    keyed_table.upsert(spark.range(2))
    keyed_table.upsert(spark.range(3))
    Table(spark, f"{output}/split", partition_by="part").replace(
        spark.range(2).selectExpr("id as part", "id")
    )
    spark.range(1).write.parquet(f"{output}/something_else")

    assert list_published_tables(spark, output) == ["keyed", "split"]
    assert ids(read_table(spark, f"{output}/keyed")) == [0, 1, 2]
    assert read_table(spark, f"{output}/split").dtypes == [
        ("part", "bigint"),
        ("id", "bigint"),
    ]
