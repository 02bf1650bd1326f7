"""Test the streaming jobs batch by batch, restarting the job for each batch."""

import itertools
import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.plans.history.versions import (
    build_deal_timelines,
    build_history_periods,
)
from martwright.streaming.deals import (
    DealHistoryStream,
    LatestDealsStream,
    MonthlyMartStream,
)
from martwright.streaming.job import StreamJob
from martwright.streaming.late_extracts import DailyChangesStream
from martwright.streaming.monitoring import ExtractVolumeStream, RunAlertsStream
from martwright.streaming.products import CatalogMartStream, ProductIngestStream
from martwright.streaming.replay import replay, run_available, run_one_batch
from tests.support.faults import failing_commits
from tests.support.rows import (
    make_arrow_table,
    parse_utc,
    collect_by_key,
    make_deal_row,
    make_raw_df,
    make_api_product,
    make_log_row,
    make_product_row,
    make_response_row,
    collect_sorted_tuples,
)
from tests.support.sql import assert_same_rows


class LandingZone:
    """A landing directory where tests write input files for a streaming job."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.path = str(folder)
        self.files = (folder / f"{index}.parquet" for index in itertools.count())

    def land(self, job: StreamJob, *rows: dict) -> Path:
        file = next(self.files)
        pq.write_table(make_arrow_table(job.source, list(rows)), file)
        return file

    def deliver(self, job: StreamJob, *rows: dict, crash_at: str | None = None) -> None:
        """Write a batch and run the job. If ``crash_at`` names a table, fail its commit once, then restart."""
        self.land(job, *rows)
        if crash_at:
            with failing_commits(crash_at), pytest.raises(StreamingQueryException):
                run_available(job.follow(self.path))
        run_available(job.follow(self.path))


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "raw_deals.parquet")


def test_stream_stops_after_one_batch_and_replay_resumes_on_raw_table_files(
    spark, landing, tmp_path, output
):
    job = LatestDealsStream(spark, output)
    for deal_id in range(3):
        landing.land(job, make_deal_row(str(deal_id)))
    run_one_batch(job.follow(landing.path, files_per_batch=1))
    assert job.read().count() == 1
    assert replay(job, str(tmp_path)).count() == 3
    assert job.deals.latest().version == 3 and len(job.read().columns) == 61


def test_processes_file_with_old_modification_time(spark, landing, output):
    job = LatestDealsStream(spark, output)
    landing.deliver(job, make_deal_row("1"))
    os.utime(landing.land(job, make_deal_row("2")), (10**9, 10**9))
    run_available(job.follow(landing.path))
    assert job.read().count() == 2


def test_deal_changing_month_is_retracted_exactly_once_after_crash(
    spark, landing, output
):
    first_day_job = MonthlyMartStream(spark, output, today=date(2026, 5, 1))
    landing.deliver(
        first_day_job,
        make_deal_row("moves", "2026-04-01", created_at=None, amount="5"),
        make_deal_row("stays", amount="1"),
    )

    next_day_job = MonthlyMartStream(spark, output, today=date(2026, 5, 2))
    stale_row = make_deal_row("stays", "2026-01-01", amount="999")
    landing.deliver(
        next_day_job,
        make_deal_row("moves", amount="7"),
        stale_row,
        crash_at="monthly_mart",
    )

    metrics_by_month = collect_by_key(
        next_day_job.read(),
        "created_month",
        "deals_created",
        "total_pipeline_value",
        "average_deal_age_days",
    )
    assert metrics_by_month == {date(2026, 1, 1): (2, 8, 107)}


def test_late_version_splits_preceding_period_without_rewriting_others(
    spark, landing, output
):
    job = DealHistoryStream(spark, output)
    landing.deliver(
        job, *(make_deal_row("1", updated_at=f"2026-01-0{day}") for day in (1, 2, 4))
    )
    landing.deliver(
        job, make_deal_row("1", updated_at="2026-01-03"), crash_at="deal_history"
    )
    periods = [
        (start.day, end and end.day)
        for start, end in collect_sorted_tuples(job.read(), "valid_from", "valid_to")
    ]
    assert periods == [(1, 2), (2, 3), (3, 4), (4, None)]
    assert job.history.last_upsert().count() == 2


def test_history_matches_full_rebuild_with_out_of_order_batches(spark, output):
    rng = random.Random(1)
    # Versions arrive roughly in order, so each batch can affect only a few of the stored periods.
    batches = [
        [
            make_deal_row(
                str(rng.randrange(40)),
                updated_at=f"2026-01-{start_day + rng.randrange(7):02d}",
            )
            for _ in range(60)
        ]
        for start_day in (1, 3, 5, 7, 9, 2)
    ]
    job = DealHistoryStream(spark, output)
    for batch_id, rows in enumerate(batches):
        job.apply(make_raw_df(spark, "raw_deals", rows), tag=str(batch_id))
    expected_df = build_history_periods(
        build_deal_timelines(
            make_raw_df(spark, "raw_deals", list(itertools.chain(*batches)))
        )
    )
    assert_same_rows(job.read(), expected_df.drop("version_no"))


def test_history_handles_duplicates_ties_nulls_and_empty_batches(
    spark, output, either_size
):
    hot_key_rows = [
        make_deal_row("busy", updated_at=f"2026-01-{day:02d}", amount="1")
        for day in range(1, 29, 2)
    ] * 4
    malformed_rows = [
        make_deal_row(None),
        make_deal_row(""),
        make_deal_row("undated", None),
        make_deal_row("unreadable", "unknown", updated_at="2026-01-02"),
    ]
    older_extract = make_deal_row(
        "busy", "2026-02-01", updated_at="2026-01-03", amount="2"
    )
    newer_extract = make_deal_row(
        "busy", "2026-05-01", updated_at="2026-01-05", amount="3"
    )
    batches = [
        [],
        [*hot_key_rows, *malformed_rows],
        [],
        [
            older_extract,
            newer_extract,
            make_deal_row("busy", updated_at="2026-01-08"),
            *malformed_rows,
        ],
        hot_key_rows,
    ]
    job = DealHistoryStream(spark, output)
    for batch_id, rows in enumerate(batches):
        job.apply(make_raw_df(spark, "raw_deals", rows), tag=str(batch_id))
    expected_df = build_history_periods(
        build_deal_timelines(
            make_raw_df(spark, "raw_deals", list(itertools.chain(*batches)))
        )
    )
    assert_same_rows(job.read(), expected_df.drop("version_no"))
    assert job.history.last_upsert().isEmpty()


def test_history_files_are_sorted_and_range_partitioned_after_compaction(
    spark, output, settings, huge
):
    def read_keys_by_file(df) -> list[list[tuple]]:
        tables = (
            pq.read_table(file, columns=job.history.keys) for file in df.inputFiles()
        )
        return [[tuple(row.values()) for row in table.to_pylist()] for table in tables]

    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = DealHistoryStream(spark, output)
    job.history.max_upserts = 1
    for month in ("2026-01", "2026-02", "2026-03"):
        rows = [
            make_deal_row(deal_id, f"{month}-{1 + key % 28:02d}")
            for key in range(60)
            for deal_id in (str(key), "busy")
        ]
        job.apply(make_raw_df(spark, "raw_deals", rows), tag=month)
        assert all(
            keys == sorted(keys)
            for keys in read_keys_by_file(job.history.last_upsert())
        )
    compacted_keys_by_file = read_keys_by_file(job.history.before_last_upsert())
    keys_in_file_order = list(itertools.chain(*sorted(compacted_keys_by_file)))
    assert len(compacted_keys_by_file) > 1 and keys_in_file_order == sorted(
        keys_in_file_order
    )


def test_catalog_retracts_min_max_prices_and_drops_empty_categories(
    spark, landing, output
):
    job = CatalogMartStream(spark, output)
    prices = {1: 1.0, 2: 5.0, 3: 9.0}
    initial_rows = [
        make_product_row(product_id, "2026-01-01", price=price)
        for product_id, price in prices.items()
    ]
    landing.deliver(
        job, *initial_rows, make_product_row(4, "2026-01-01", category="garden")
    )
    updated_rows = [
        make_product_row(1, price=6.0),
        make_product_row(3, category="toys", price=None),
        make_product_row(4, category="toys", price=None),
    ]
    landing.deliver(job, *updated_rows, crash_at="catalog_mart")
    metric_columns = [
        "product_count",
        "min_product_price",
        "max_product_price",
        "total_catalog_value",
    ]
    assert collect_by_key(job.read(), "product_category", *metric_columns) == {
        "kitchen": (2, 5, 6, 11),
        "toys": (2, None, None, None),
    }


def test_late_primary_response_replaces_fallback_and_invalid_responses_are_quarantined_once(
    spark, landing, output
):
    job = ProductIngestStream(spark, output)
    # The malformed body is synthetic test data.
    malformed_response = make_response_row("late", "<html>")
    landing.deliver(
        job,
        malformed_response,
        make_response_row(
            "late", {"products": [make_api_product(1), make_api_product(2)]}, rank=2
        ),
        make_response_row("empty", []),
    )
    assert collect_sorted_tuples(job.read(), "id") == [(1,), (2,)]

    second_batch = [
        malformed_response,
        make_response_row("late", [make_api_product(3)]),
        make_response_row("empty", {"products": [make_api_product(4)]}, rank=2),
    ]
    landing.deliver(job, *second_batch, crash_at="raw_products")
    assert collect_sorted_tuples(job.read(), "id") == [(3,)]
    assert collect_sorted_tuples(job.quarantine.read(), "response_id", "verdict") == [
        (malformed_response["response_id"], "bad_json")
    ]


def test_extract_volume_deduplicates_records_across_batches(spark, landing, output):
    job = ExtractVolumeStream(spark, output)
    duplicate_row = make_deal_row("1", "2026-04-30", updated_at="2026-04-29")
    landing.deliver(job, duplicate_row, duplicate_row)
    landing.deliver(
        job,
        duplicate_row,
        make_deal_row(None, updated_at="2026-04-28T23:59:59.5"),
        crash_at="extract_volume",
    )
    metrics_by_day = collect_by_key(
        job.read(),
        "extracted_date",
        "records",
        "null_id_records",
        "late_records",
        "max_lag_seconds",
    )
    assert metrics_by_day == {date(2026, 4, 30): (2, 1, 1, 86_400)}


def test_late_failure_merges_two_incidents(spark, landing, output):
    job = RunAlertsStream(spark, output)
    failures = {
        day: make_log_row(f"run-{day}", "failed", f"2026-01-0{day}")
        for day in (1, 2, 3, 5)
    }
    landing.deliver(
        job,
        failures[1],
        failures[3],
        failures[5],
        make_log_row("run-1", "success", "2026-01-02"),
    )
    assert job.read().count() == 3
    landing.deliver(job, failures[2], failures[1])
    assert collect_sorted_tuples(
        job.read(), "first_failed_at", "last_failed_at", "failed_runs"
    ) == [
        (parse_utc("2026-01-01"), parse_utc("2026-01-03"), 3),
        (parse_utc("2026-01-05"), parse_utc("2026-01-05"), 1),
    ]


def test_daily_changes_evicts_closed_days_diverts_late_rows_and_deduplicates(
    spark, landing, output
):
    def make_change(deal_id: str, change_day: int, extract_day: int) -> dict:
        return make_deal_row(
            deal_id,
            f"2026-01-{extract_day:02d}T12:00:00",
            updated_at=f"2026-01-{change_day:02d}",
        )

    job = DailyChangesStream(spark, output)
    on_time = make_change("a", 1, 1)
    extracted_late = make_change("slow", 1, 4)
    future_dated = make_change("ahead", 30, 1)
    delivered_late = make_change("stuck", 1, 1)
    landing.deliver(
        job, on_time, on_time, make_change("a", 1, 3), extracted_late, future_dated
    )
    landing.deliver(
        job, on_time, extracted_late, make_change("b", 10, 10), crash_at="late_extracts"
    )
    landing.land(job, on_time, delivered_late, delivered_late, make_change("c", 9, 10))
    query = job.follow(landing.path).trigger(availableNow=True).start()
    query.awaitTermination()

    expected_reasons = {
        "slow": "extracted_late",
        "ahead": "undated",
        "stuck": "delivered_late",
    }
    assert collect_by_key(job.late_rows.read(), "id", "reason") == expected_reasons
    expected_late_rows = make_arrow_table(
        "raw_deals", [extracted_late, future_dated, delivered_late]
    )
    assert_same_rows(
        job.late_rows.read().select(expected_late_rows.column_names), expected_late_rows
    )
    assert collect_by_key(
        job.read(),
        "change_date",
        "changed_deals",
        "on_time_rows",
        "late_rows",
        "is_closed",
    ) == {
        date(2026, 1, 1): (1, 2, 2, True),
        date(2026, 1, 9): (1, 1, 0, False),
        date(2026, 1, 10): (1, 1, 0, False),
        date(2026, 1, 30): (0, 0, 1, False),
    }
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
