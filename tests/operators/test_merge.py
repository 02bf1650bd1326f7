import random

from martwright.operators.latest import latest_per_key
from martwright.operators.merge import describe_merge, upsert_latest
from martwright.sources.tables import KeyedTable
from tests.support.rows import collect_by_key, make_df
from tests.support.sql import assert_same_rows

SCHEMA = "key string, version int, note string"


def test_upsert_replaces_existing_row_only_with_newer_version(
    spark, output, either_size
):
    table = KeyedTable(spark, output, ["key"])
    existing_rows = [
        (key, 5, "old")
        for key in ("later", "tied", "earlier", "undated", "absent", None)
    ]
    upsert_latest(table, make_df(spark, existing_rows, SCHEMA), ["version"])
    incoming_versions = {
        "later": 6,
        "tied": 5,
        "earlier": 4,
        "undated": None,
        "unknown": None,
        None: 6,
    }
    batch = make_df(
        spark,
        [(key, version, "new") for key, version in incoming_versions.items()] * 2,
        SCHEMA,
    )

    upsert_latest(table, batch, ["version"])

    merge_report = describe_merge(table, batch, ["note"]).selectExpr(
        "*", "replaced.note as old_note"
    )
    assert collect_by_key(merge_report, "key", "note", "merge_action", "old_note") == {
        "later": ("new", "updated", "old"),
        "tied": ("old", "ignored", None),
        "earlier": ("old", "ignored", None),
        "undated": ("old", "ignored", None),
        "absent": ("old", "untouched", None),
        "unknown": ("new", "inserted", None),
        None: ("new", "updated", "old"),
    }
    assert_same_rows(merge_report.select("key", "version", "note"), table.read())


def test_upsert_is_independent_of_batch_order(spark, output):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, *"abcdefghij"]), version, f"note {version}")
        for version in rng.sample(range(60), 60)
    ]
    table = KeyedTable(spark, output, ["key"], max_upserts=2)
    for start in range(0, 60, 10):
        upsert_latest(
            table, make_df(spark, rows[start : start + 12], SCHEMA), ["version"]
        )
    assert_same_rows(
        table.read(), latest_per_key(make_df(spark, rows, SCHEMA), ["key"], ["version"])
    )
