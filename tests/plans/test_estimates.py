"""Test approximate queries against exact counts, and stage win probabilities against fixed-point iteration."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest

from martwright.plans.history.stages import stage_win_chance
from martwright.plans.quality.profiles import (
    HOT_KEY_COLUMNS,
    approx_active_deals,
    approx_column_profile,
    approx_hot_keys,
    find_heavy_hitters,
)
from martwright.plans.sales.breakdowns import (
    AMOUNT_QUANTILES,
    approx_amount_quantiles,
    estimate_amount_quantiles,
)
from martwright.sources.raw import raw_path
from tests.support.rows import collect_by_key, collect_records
from tests.support.sql import run_reference_sql


@pytest.fixture(params=["awkward", "sample"])
def data(request, awkward_data, sample_data) -> str:
    return awkward_data if request.param == "awkward" else str(sample_data / "sf0.01")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profiles(spark, data):
    tables = {
        name: pq.read_table(raw_path(data, name))
        for name in ("raw_deals", "raw_products")
    }
    profiles = collect_records(approx_column_profile(spark, data))
    assert len(profiles) == 69
    for profile in profiles:
        column = tables[profile["table_name"]][profile["column_name"]]
        assert (profile["total_rows"], profile["null_rows"]) == (
            len(column),
            column.null_count,
        )
        assert profile["approx_distinct"] == approx_count(
            len(column.drop_null().unique())
        )


def assert_heavy_hitters(actual, values: list) -> None:
    counts = Counter(value for value in values if value is not None)
    total = len(values)
    reported = collect_by_key(actual, "key_value", "approx_rows", "total_rows")
    assert {value for value, count in counts.items() if count * 100 >= total} <= set(
        reported
    )
    for value, metrics in reported.items():
        assert counts[value] * 200 >= total
        assert metrics == (pytest.approx(counts[value], abs=total / 200), total)


def test_hot_keys(spark, data):
    hot_keys = approx_hot_keys(spark, data)
    raw = pq.read_table(raw_path(data, "raw_deals"))
    for column in HOT_KEY_COLUMNS:
        assert_heavy_hitters(
            hot_keys.where(hot_keys.column_name == column), raw[column].to_pylist()
        )


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    value_expr = "case when id % 100 = 0 then '' when id % 250 = 1 then 'rare' when id % 5 != 2 then string(id) end as value"
    df = spark.range(0, 200_000, numPartitions=20).selectExpr(value_expr)
    assert_heavy_hitters(
        find_heavy_hitters(df, ["value"], 0.01), df.toArrow()["value"].to_pylist()
    )


def test_active_deals(spark, data):
    deals_by_day = defaultdict(set)
    for version in run_reference_sql("deal_history", data).to_pylist():
        deals_by_day[version["valid_from"].date()].add(version["deal_id"])
    estimates = collect_by_key(
        approx_active_deals(spark, data),
        "activity_date",
        "active_deals",
        "active_deals_30d",
    )
    assert set(estimates) == set(deals_by_day)
    for day, metrics in estimates.items():
        deals_in_window = set().union(
            *(
                deals
                for other_day, deals in deals_by_day.items()
                if 0 <= (day - other_day).days < 30
            )
        )
        assert metrics == (
            approx_count(len(deals_by_day[day])),
            approx_count(len(deals_in_window)),
        )


def assert_quantiles(actual, deals: list[dict]) -> None:
    amounts_by_group = defaultdict(list)
    for deal in deals:
        if deal["effective_amount"] != 0:
            amounts_by_group[deal["pipeline_id"], deal["deal_status"]].append(
                deal["effective_amount"]
            )
    for row in collect_records(actual):
        amounts = amounts_by_group.pop((row["pipeline_id"], row["deal_status"]))
        assert row["deal_count"] == len(amounts)
        for name, quantile in AMOUNT_QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(amount < row[name] for amount in amounts)
                <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                sum(amount <= row[name] for amount in amounts)
                >= (quantile - 0.005) * len(amounts) - 1
            )
    assert not amounts_by_group


def test_amount_quantiles(spark, data):
    assert_quantiles(
        approx_amount_quantiles(spark, data),
        run_reference_sql("enriched_deals", data).to_pylist(),
    )


def test_large_group_quantiles_are_input_values_with_full_decimal_precision(spark):
    deals = spark.range(60_000).selectExpr(
        "string(null) as pipeline_id",
        "'Open' as deal_status",
        "cast(concat(xxhash64(id) div 1000, '.123456789') as decimal(38,9)) as effective_amount",
    )
    assert_quantiles(estimate_amount_quantiles(deals), collect_records(deals))


def test_stage_win_probabilities(spark, data, either_size):
    won, lost = object(), object()
    paths = defaultdict(list)
    for version in (
        run_reference_sql("deal_history", data).sort_by("valid_from").to_pylist()
    ):
        path = paths[version["deal_id"]]
        state = {"Open": version["deal_stage_id"], "Closed Won": won}.get(
            version["deal_status"], lost
        )
        if state is not None and path[-1:] not in ([won], [lost]):
            path.append(state)
    transitions = {
        state: Counter()
        for path in paths.values()
        for state in path
        if state not in (won, lost)
    }
    for path in paths.values():
        for stage, next_state in pairwise(state for state, _ in groupby(path)):
            transitions[stage][next_state] += 1
    win_probability = defaultdict(float, {won: 1.0})
    for _ in range(2_000):
        for stage, outgoing in transitions.items():
            win_probability[stage] = sum(
                win_probability[state] * count / outgoing.total()
                for state, count in outgoing.items()
            )

    actual = collect_by_key(
        stage_win_chance(spark, data), "deal_stage_id", "moves_out", "win_chance"
    )
    assert actual == {
        stage: (outgoing.total(), pytest.approx(win_probability[stage]))
        for stage, outgoing in transitions.items()
    }
