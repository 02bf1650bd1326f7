import pytest

from martwright.operators import joins, skew
from martwright.operators.joins import (
    broadcast_if_small,
    skew_aware_lookup,
    prefilter_by_batch_keys,
)
from martwright.operators.skew import find_crowd
from tests.support.rows import make_df, collect_sorted_tuples

KEYS = ["large"] * 200 + [None] * 100 + ["unknown"] * 100 + ["small", "small", "lonely"]
LABELS = {"large": "L", None: "N", "small": "S", "unused": "U"}


@pytest.fixture
def rows(spark):
    return make_df(spark, enumerate(KEYS), "serial int, key string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_null_safe_and_joins_each_row_once(spark, rows, how, either_size):
    joined = skew_aware_lookup(
        rows, make_df(spark, LABELS.items(), "key string, label string"), ["key"], how
    )
    expected = [
        (row_id, LABELS.get(key))
        for row_id, key in enumerate(KEYS)
        if how == "left" or key in LABELS
    ]
    assert collect_sorted_tuples(joined, "serial", "label") == expected


def test_only_frequent_keys_are_detected_as_hot_keys(rows, huge):
    hot_key_rows = rows.where(find_crowd(rows, ["key"]).holds(["key"]))
    assert set(collect_sorted_tuples(hot_key_rows, "key")) == {
        ("large",),
        (None,),
        ("unknown",),
    }


def test_hot_key_limit_keeps_most_frequent_keys(rows, huge, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CROWDED_KEYS", 1)
    assert set(
        collect_sorted_tuples(
            rows.where(find_crowd(rows, ["key"]).holds(["key"])), "key"
        )
    ) == {("large",)}


def test_small_table_has_no_hot_keys(rows):
    assert not find_crowd(rows, ["key"])


def test_prefilters_only_when_batch_keys_can_be_broadcast(spark, rows, monkeypatch):
    batch = make_df(spark, [("small",), (None,)], "key string")
    assert prefilter_by_batch_keys(rows, batch, ["key"]).count() == 102
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert prefilter_by_batch_keys(rows, batch, ["key"]) is rows


def test_skips_broadcast_above_row_limit(rows, monkeypatch):
    assert broadcast_if_small(rows) is not rows
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", len(KEYS) - 1)
    assert broadcast_if_small(rows) is rows
