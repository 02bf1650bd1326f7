"""Test incremental refreshes of the stored deal tables, including crash recovery."""

import os

import pyarrow.parquet as pq
import pytest

from martwright.operators.reconcile import ReconciliationError
from martwright.plans.deals.catch_up import backfill_monthly_mart
from martwright.plans.deals.incremental import (
    monthly_mart_changed_months,
    monthly_mart_incremental,
    refresh_changed_months,
)
from martwright.plans.deals.marts import MonthlyMartTable
from martwright.plans.deals.merge import DealLoader, deal_merge_load
from martwright.plans.deals.snapshot import (
    GENERATION_CUTOFFS,
    deal_snapshot,
    build_generation_runs,
    open_snapshot,
)
from martwright.sources.landing import list_landed_files, filter_to_new_files
from martwright.sources.raw import read_raw
from martwright.sources.tables import KeyedTable
from martwright.workspace import run_concurrently
from tests.support.cost import count_input_rows
from tests.support.faults import InjectedError, failing_commits
from tests.support.rows import (
    make_arrow_table,
    parse_utc,
    collect_by_key,
    make_deal_row,
    make_raw_df,
    collect_sorted_tuples,
    write_tables,
)
from tests.support.sql import assert_same_rows, run_reference_sql


def make_deal_in_month(
    deal_id: str, month: str | None, extracted_at: str = "2026-04-30", **overrides: str
) -> dict:
    return make_deal_row(
        deal_id, extracted_at, created_at=month and f"{month}-10", **overrides
    )


def collect_months(mart) -> dict[str | None, tuple[int, str]]:
    """Map each month to its deal count and the date of the run that wrote it."""
    rows = collect_sorted_tuples(
        mart, "created_month", "deals_created", "mart_updated_at"
    )
    return {
        month and f"{month:%Y-%m}": (deal_count, f"{updated_at:%m-%d}")
        for month, deal_count, updated_at in rows
    }


def test_lookback_leaves_old_null_and_emptied_months_unchanged(spark, tmp_path, output):
    initial_rows = [
        make_deal_in_month(str(i), month, "2026-02-14")
        for i, month in enumerate(["2025-12", None, "2026-02"])
    ]
    new_rows = [
        make_deal_in_month("old", "2025-12"),
        make_deal_in_month("undated", None),
        make_deal_in_month("2", "2026-01"),
        make_deal_in_month("new", "2026-04"),
    ]
    data = write_tables(tmp_path / "data", raw_deals=initial_rows + new_rows)
    expected = {
        None: (1, "02-15"),
        "2025-12": (1, "02-15"),
        "2026-01": (1, "05-01"),
        "2026-02": (1, "02-15"),
        "2026-04": (1, "05-01"),
    }
    assert collect_months(monthly_mart_incremental(spark, data, output)) == expected
    assert collect_months(monthly_mart_incremental(spark, data, output)) == expected
    assert (
        sum(
            part.startswith("write=00000001")
            for part in MonthlyMartTable(spark, output).latest().parts
        )
        == 3
    )


def test_lookback_loads_nothing_without_a_stored_month(spark, tmp_path):
    data = write_tables(
        tmp_path,
        raw_deals=[
            make_deal_in_month("1", None, "2026-01-01"),
            make_deal_in_month("2", "2026-04"),
        ],
    )
    assert collect_months(monthly_mart_incremental(spark, data)) == {None: (1, "02-15")}


def test_only_changed_months_are_overwritten_or_deleted(spark, tmp_path):
    month_by_deal = {
        "moves": "2020-01",
        "gets_a_date": None,
        "stays": "2021-01",
        "outdated_copy": "2022-01",
    }
    rows = [
        make_deal_in_month(deal_id, month, "2026-01-01")
        for deal_id, month in month_by_deal.items()
    ]
    rows += [
        make_deal_in_month("moves", "2023-01"),
        make_deal_in_month("gets_a_date", "2023-01"),
        make_deal_in_month("outdated_copy", "2024-01", "n/a"),
    ]
    mart = monthly_mart_changed_months(spark, write_tables(tmp_path, raw_deals=rows))
    assert collect_months(mart) == {
        "2021-01": (1, "04-24"),
        "2022-01": (1, "04-24"),
        "2023-01": (2, "05-01"),
    }


def test_refresh_after_long_gap_processes_all_rows_since_last_run(
    spark, tmp_path, output
):
    rows = [
        make_deal_in_month("1", "2020-01"),
        make_deal_in_month("2", "2021-01", "2026-05-02"),
    ]
    monthly_mart_changed_months(
        spark, write_tables(tmp_path / "may", raw_deals=rows[:1]), output
    )
    mart = monthly_mart_changed_months(
        spark,
        write_tables(tmp_path / "july", raw_deals=rows),
        output,
        parse_utc("2026-07-01"),
    )
    assert collect_months(mart) == {"2020-01": (1, "05-01"), "2021-01": (1, "07-01")}


@pytest.mark.parametrize(
    "next_run", ["2026-05-02", "2026-05-03"], ids=["repeated", "followed_by_another"]
)
def test_next_run_recovers_changed_months_from_failed_refresh(spark, output, next_run):
    mart = MonthlyMartTable(spark, output)
    current_deals = KeyedTable(spark, f"{output}/deals", ["deal_id"])
    updates = make_raw_df(
        spark, "raw_deals", [make_deal_in_month("1", "2021-01", "2026-05-01")]
    )
    refresh_changed_months(
        mart,
        current_deals,
        make_raw_df(spark, "raw_deals", [make_deal_in_month("1", "2020-01")]),
        parse_utc("2026-05-01"),
    )
    with failing_commits("monthly_mart"), pytest.raises(InjectedError):
        refresh_changed_months(mart, current_deals, updates, parse_utc("2026-05-02"))
    refresh_changed_months(mart, current_deals, updates, parse_utc(next_run))
    assert list(collect_months(mart.read())) == ["2021-01"]


def test_backfill_resumed_after_crash_matches_uninterrupted_backfill(spark, tmp_path):
    rows = [
        make_deal_in_month("1", "2026-01", "2026-01-20"),
        make_deal_in_month("1", "2026-03", "2026-02-20"),
        make_deal_in_month("2", "2026-01"),
    ]
    raw = make_raw_df(spark, "raw_deals", rows)
    run_times = [
        parse_utc("2026-02-01"),
        parse_utc("2026-03-01"),
        parse_utc("2026-05-01"),
    ]
    resumed_output = str(tmp_path / "disturbed")
    backfill_monthly_mart(raw, resumed_output, run_times, until=run_times[0])
    with failing_commits("monthly_mart_runs"), pytest.raises(InjectedError):
        backfill_monthly_mart(raw, resumed_output, run_times)
    assert_same_rows(
        backfill_monthly_mart(raw, resumed_output, run_times),
        backfill_monthly_mart(raw, str(tmp_path / "undisturbed"), run_times),
    )


def test_failed_merge_leaves_deals_readable_and_can_be_retried(spark, output):
    loader = DealLoader(spark, output)
    loader.merge(
        make_raw_df(spark, "raw_deals", [make_deal_row("1", "2026-01-01", amount="1")])
    )
    null_id_row = make_deal_row(None)
    batch = make_raw_df(
        spark, "raw_deals", [make_deal_row("1", amount="2"), null_id_row, null_id_row]
    )
    with failing_commits("current_deals"), pytest.raises(InjectedError):
        loader.merge(batch)
    assert collect_by_key(loader.current.read(), "deal_id", "amount") == {"1": 1}

    for expected_action in ("updated", "ignored"):
        loader.merge(batch)
        assert collect_by_key(
            loader.describe(batch), "deal_id", "amount", "merge_action"
        ) == {"1": (2, expected_action)}
    assert len(loader.current.read().columns) == 61
    assert collect_sorted_tuples(loader.without_id.read(), "_airbyte_raw_id") == [
        (null_id_row["_airbyte_raw_id"],)
    ]


def test_merge_load_scans_raw_table_once_for_new_rows(
    spark, tmp_path, output, either_size
):
    rows = [
        *(make_deal_row(str(i % 10), "2026-01-01") for i in range(2_000)),
        make_deal_row("1"),
        make_deal_row("new"),
        make_deal_row(None),
    ]
    data = write_tables(tmp_path, raw_deals=rows)
    deal_merge_load(spark, data, output)

    def rerun_load() -> None:
        spark.sparkContext.setJobGroup(output, "A merge into stored deals")
        deal_merge_load(spark, data, output).toArrow()

    run_concurrently(spark, rerun_load)
    assert len(rows) <= count_input_rows(spark, output) <= 1.5 * len(rows)


def test_merge_load_handles_duplicates_and_rows_missing_id_or_timestamp(
    spark, tmp_path, output, either_size
):
    initial_rows = [
        make_deal_row(deal_id, "2026-01-01", amount="1")
        for deal_id in ("updated", "ignored", "untouched", "", None)
    ]
    new_rows = [
        make_deal_row("updated", amount="2"),
        make_deal_row("ignored", "unknown", amount="2"),
        make_deal_row("inserted", None),
        make_deal_row(None),
    ]
    merged = deal_merge_load(
        spark, write_tables(tmp_path, raw_deals=[*initial_rows, *new_rows] * 2), output
    )
    assert collect_by_key(merged, "deal_id", "amount", "merge_action") == {
        "updated": (2, "updated"),
        "ignored": (1, "ignored"),
        "untouched": (1, "untouched"),
        "": (1, "untouched"),
        "inserted": (None, "inserted"),
    }
    assert_same_rows(
        DealLoader(spark, output).without_id.read(),
        make_arrow_table("raw_deals", [initial_rows[-1], new_rows[-1]]),
    )


def test_snapshot_resumes_from_last_completed_run(spark, awkward_data, output):
    snapshot = open_snapshot(spark, output)
    snapshot.take(
        *build_generation_runs(
            read_raw(spark, awkward_data, "raw_deals"), GENERATION_CUTOFFS
        )[0]
    )
    deal_snapshot(spark, awkward_data, output)
    assert_same_rows(
        deal_snapshot(spark, awkward_data, output),
        run_reference_sql("deal_snapshot", awkward_data),
    )
    assert snapshot.table.latest().version == 3


def test_loads_late_arriving_row_without_rereading_older_files(spark, tmp_path, output):
    landing_dir = tmp_path / "raw_deals.parquet"
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table("raw_deals", [make_deal_in_month("1", "2020-01")]),
        landing_dir / "early",
    )
    os.utime(landing_dir / "early", (10**9, 10**9))
    monthly_mart_changed_months(spark, str(tmp_path), output)
    pq.write_table(
        make_arrow_table(
            "raw_deals", [make_deal_in_month("2", "2021-01", "2026-04-30T23:30:00")]
        ),
        landing_dir / "late",
    )

    for run_at in (parse_utc("2026-05-02"), parse_utc("2026-05-03")):
        mart = monthly_mart_changed_months(spark, str(tmp_path), output, run_at)
        assert collect_months(mart) == {
            "2020-01": (1, "05-01"),
            "2021-01": (1, "05-02"),
        }
    raw = read_raw(spark, str(tmp_path), "raw_deals")
    files = list_landed_files(raw)
    assert collect_sorted_tuples(
        filter_to_new_files(raw, files, files.where("file_path like '%early'")), "id"
    ) == [("2",)]


def test_reconciliation_fails_when_mart_is_missing_a_raw_deal(spark, tmp_path, output):
    data = write_tables(
        tmp_path / "data", raw_deals=[make_deal_in_month("1", "2020-01")]
    )
    monthly_mart_changed_months(spark, data, output)
    for table in (
        MonthlyMartTable(spark, output),
        KeyedTable(spark, f"{output}/monthly_mart_deals", ["deal_id"]),
    ):
        table.replace(table.read().limit(0))
    with pytest.raises(ReconciliationError, match="total_deals"):
        monthly_mart_changed_months(spark, data, output, parse_utc("2026-05-02"))
