from datetime import datetime

import pytest

from martwright.operators.snapshot import Snapshot
from tests.support.faults import InjectedError, failing_commits
from tests.support.rows import parse_utc, collect_by_key, make_df, collect_sorted_tuples


def day(day_of_month: int) -> datetime:
    return parse_utc(f"2026-01-{day_of_month:02d}")


def source(spark, note: str = "", **updated_on: int):
    rows = [(key, day(day_of_month), note) for key, day_of_month in updated_on.items()]
    return make_df(spark, rows, "key string, updated_at timestamp, note string")


def collect_periods(snapshot: Snapshot) -> list[tuple]:
    versions = collect_sorted_tuples(
        snapshot.read(), "key", "valid_from", "valid_to", "note"
    )
    return [
        (key, start.day, end and end.day, note) for key, start, end, note in versions
    ]


@pytest.fixture
def snapshot(spark, output):
    return Snapshot(spark, f"{output}/history", key="key", updated_at="updated_at")


def test_tracks_new_changed_deleted_and_reappearing_keys(spark, snapshot, either_size):
    runs = {
        10: source(
            spark,
            "first",
            edited=1,
            same=1,
            backdated=5,
            returns=1,
            returns_as_it_was=1,
        ),
        20: source(spark, "second", edited=15, same=1, backdated=4, added=12),
        30: source(
            spark,
            "third",
            edited=15,
            same=1,
            backdated=5,
            returns=25,
            returns_as_it_was=1,
        ),
    }
    changes = []
    for run_day, source_df in runs.items():
        changes.append(
            collect_by_key(snapshot.pending_changes(source_df), "key", "change_type")
        )
        snapshot.take(source_df, day(run_day))

    assert {key: [run.get(key) for run in changes] for key in changes[1]} == {
        "edited": ["new", "changed", "unchanged"],
        "same": ["new", "unchanged", "unchanged"],
        "backdated": ["new", "unchanged", "unchanged"],
        "added": [None, "new", "vanished"],
        "returns": ["new", "vanished", "returned"],
        "returns_as_it_was": ["new", "vanished", "still_closed"],
    }
    assert collect_periods(snapshot) == [
        ("added", 12, 30, "second"),
        ("backdated", 5, None, "first"),
        ("edited", 1, 15, "first"),
        ("edited", 15, None, "second"),
        ("returns", 1, 20, "first"),
        ("returns", 25, None, "third"),
        ("returns_as_it_was", 1, 20, "first"),
        ("same", 1, None, "first"),
    ]
    assert len(collect_by_key(snapshot.read(), "scd_id", "key")) == 8


def test_empty_source_closes_all_open_versions(spark, snapshot):
    snapshot.take(source(spark, a=1), day(10))
    snapshot.take(source(spark), day(20))
    assert collect_periods(snapshot) == [("a", 1, 20, "")]


def test_replaying_latest_or_earlier_run_is_a_noop(spark, snapshot):
    snapshot.take(source(spark, a=1), day(10))
    snapshot.take(source(spark, a=2, b=2), day(20))
    periods_before = collect_periods(snapshot)
    snapshot.take(source(spark, a=2, b=2), day(20))
    snapshot.take(source(spark, a=1), day(10))
    assert collect_periods(snapshot) == periods_before


def test_failed_run_preserves_history_and_can_be_retried(spark, snapshot):
    snapshot.take(source(spark, a=1), day(10))
    with failing_commits("history"), pytest.raises(InjectedError):
        snapshot.take(source(spark, a=2), day(20))
    assert collect_periods(snapshot) == [("a", 1, None, "")]
    snapshot.take(source(spark, a=2), day(20))
    assert collect_periods(snapshot) == [("a", 1, 2, ""), ("a", 2, None, "")]


def test_closed_versions_are_not_rewritten(spark, snapshot):
    for run_number in (1, 2, 3):
        snapshot.take(source(spark, a=run_number), day(10 * run_number))
    assert (
        sum(part.startswith("write=00000002") for part in snapshot.table.latest().parts)
        == 1
    )


def test_existing_version_is_not_reinserted(spark, snapshot, either_size):
    for run_day, updated_on in enumerate([{"a": 5}, {}, {"a": 3}, {"a": 5}], start=10):
        snapshot.take(source(spark, **updated_on), day(run_day))
    assert collect_periods(snapshot) == [("a", 3, None, ""), ("a", 5, 11, "")]


def test_shuffles_keys_and_timestamps_but_not_payload(spark, snapshot, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    row_count, note_bytes = 2_000, 64 * 100

    def make_wide_source(updated_count: int):
        return spark.range(row_count).selectExpr(
            "string(id) as key",
            f"timestamp_seconds(if(id < {updated_count}, 2, 1)) as updated_at",
            "array_join(transform(sequence(1, 100), part -> sha2(concat(id, ' ', part), 256)), '') as note",
        )

    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    snapshot.take(make_wide_source(updated_count=0), day(10))
    bytes_before = get_shuffle_write_bytes()
    snapshot.take(make_wide_source(updated_count=20), day(20))
    assert 0 < get_shuffle_write_bytes() - bytes_before < row_count * note_bytes / 20
    assert snapshot.read().count() == row_count + 20
