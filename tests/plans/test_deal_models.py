"""Test the business rules of staging, enrichment and the sales marts using hand-written deals."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.plans.deals import compaction
from martwright.plans.deals.compaction import compact_raw_deals, raw_deals_compaction
from martwright.plans.deals.enrichment import enrich_deals, enriched_deals
from martwright.plans.deals.marts import build_monthly_mart, monthly_mart, sales_mart
from martwright.plans.deals.staging import extracted_before, stage_deals
from martwright.sources.raw import read_raw
from martwright.sources.tables import read_table
from tests.support.rows import (
    parse_utc,
    collect_by_key,
    make_deal_row,
    make_raw_df,
    collect_records,
    collect_sorted_tuples,
    write_tables,
)
from tests.support.sql import assert_same_rows


def make_enriched_deals(spark, *rows: dict):
    return enrich_deals(
        stage_deals(make_raw_df(spark, "raw_deals", list(rows))), date(2026, 5, 1)
    )


def test_staging_deduplication_orders_by_extracted_updated_modified_then_raw_id(spark):
    stale_latest_pairs = [
        (
            make_deal_row("extracted", "2026-01-01", updated_at="2026-03-01"),
            make_deal_row("extracted", "2026-01-02"),
        ),
        (
            make_deal_row("offset", "2026-01-02T04:00:00+05:30"),
            make_deal_row("offset", "2026-01-01T23:00:00Z"),
        ),
        (
            make_deal_row("unreadable", "9999"),
            make_deal_row("unreadable", "2020-01-01"),
        ),
        (
            make_deal_row("updated", hs_last_modified_at="2026-03-01"),
            make_deal_row("updated", updated_at="2020-01-01"),
        ),
        (
            make_deal_row("modified", airbyte_raw_id="z"),
            make_deal_row("modified", hs_last_modified_at="2020-01-01"),
        ),
        (
            make_deal_row("tied", None, airbyte_raw_id="Z"),
            make_deal_row("tied", None, airbyte_raw_id="a"),
        ),
        (make_deal_row(None, "2026-01-01"), make_deal_row(None, "2026-01-02")),
    ]
    rows = [row for pair in stale_latest_pairs for row in pair] * 2
    staged = collect_by_key(
        stage_deals(make_raw_df(spark, "raw_deals", rows)), "deal_id", "airbyte_raw_id"
    )
    assert staged == {
        latest["id"]: latest["_airbyte_raw_id"] for _, latest in stale_latest_pairs
    }


def test_extracted_before_compares_instants_regardless_of_timestamp_format(spark):
    before = ["2026-02-14T23:59:59.999999", " 2026-02-14", "2026-02-15T17:59:59+18:00"]
    not_before = [
        "2026-02-15",
        "2026-02-14T06:00:00-18:00",
        " 2027-01-01",
        "2024",
        "",
        None,
    ]
    raw = make_raw_df(
        spark,
        "raw_deals",
        [make_deal_row("1", extracted_at) for extracted_at in before + not_before],
    )
    actual = raw.withColumn("is_before", extracted_before(parse_utc("2026-02-15")))
    expected = dict.fromkeys(before, True) | dict.fromkeys(not_before, False)
    assert collect_by_key(actual, "_airbyte_extracted_at", "is_before") == expected


def test_deal_status_and_open_closed_status_are_derived_independently(spark):
    deals = make_enriched_deals(
        spark,
        make_deal_row("unflagged"),
        make_deal_row(
            "all", is_closed="true", is_closed_won="true", is_closed_lost="true"
        ),
        make_deal_row("lost", is_closed="true", is_closed_lost="true"),
        make_deal_row("other", is_closed="TRUE", is_closed_won="yes"),
        make_deal_row("won_but_open", is_closed_won="true"),
    )
    assert collect_by_key(deals, "deal_id", "deal_status", "open_closed_status") == {
        "unflagged": ("Open", "Open"),
        "all": ("Closed Won", "Closed"),
        "lost": ("Closed Lost", "Closed"),
        "other": ("Closed Other", "Closed"),
        "won_but_open": ("Closed Won", "Open"),
    }


def test_only_effective_amount_falls_back_to_other_amount_columns(spark):
    deals = make_enriched_deals(
        spark,
        make_deal_row(
            "own",
            amount="1000.01",
            closed_amount="7",
            deal_stage_probability="0.12345678",
        ),
        make_deal_row(
            "fallback", amount="n/a", closed_amount="60000", deal_stage_probability="1"
        ),
        make_deal_row("zero", amount="0", amount_in_home_currency="7"),
        make_deal_row("nothing"),
        *(
            make_deal_row(amount, amount=amount)
            for amount in ("-1", "5000", "20000", "50000")
        ),
    )
    assert collect_by_key(
        deals,
        "deal_id",
        "effective_amount",
        "weighted_pipeline_amount",
        "amount_bucket",
    ) == {
        "own": (Decimal("1000.01"), Decimal("123.458014568"), "Under 5k"),
        "fallback": (60_000, 0, "No Amount"),
        "zero": (0, 0, "Under 5k"),
        "nothing": (0, 0, "No Amount"),
        "-1": (-1, 0, "Under 5k"),
        "5000": (5_000, 0, "5k - 20k"),
        "20000": (20_000, 0, "20k - 50k"),
        "50000": (50_000, 0, "50k+"),
    }


def test_monthly_mart_averages_nonzero_amounts_and_divides_wins_by_closed_deals(spark):
    deals = make_enriched_deals(
        spark,
        make_deal_row(
            "1",
            amount="300",
            is_closed="true",
            is_closed_won="true",
            notes_last_contacted_at="2026-04-21",
        ),
        make_deal_row("2", amount="-100", is_closed_won="true"),
        make_deal_row("3", amount="0", created_at="2026-02-01T00:00:00+01:00"),
    )
    (mart_row,) = collect_records(build_monthly_mart(deals, RUN_AT))
    assert mart_row == {
        "created_month": date(2026, 1, 1),
        "deals_created": 3,
        "open_deals": 2,
        "closed_deals": 1,
        "won_deals": 2,
        "lost_deals": 0,
        "closed_other_deals": 0,
        "total_pipeline_value": 200,
        "weighted_pipeline_value": 0,
        "average_deal_value": 100,
        "average_deal_age_days": (106 + 106 + 90) / 3,
        "average_days_since_last_contact": 10,
        "win_rate": 2,
        "loss_rate": 0,
        "mart_updated_at": RUN_AT,
    }


def test_views_keep_all_columns(spark, awkward_data):
    enriched_deals(spark, awkward_data)
    assert len(spark.table("stg_deals").columns) == 61
    assert len(spark.table("enriched_deals").columns) == 68


def test_full_refresh_overwrites_existing_rows(spark, tmp_path, output):
    old_data = write_tables(
        tmp_path / "earlier", raw_deals=[make_deal_row("1", created_at="2025-01-01")]
    )
    new_data = write_tables(
        tmp_path / "later", raw_deals=[make_deal_row("2", created_at=None)]
    )
    for build_mart in (monthly_mart, sales_mart):
        build_mart(spark, old_data, output)
        assert collect_sorted_tuples(
            build_mart(spark, new_data, output), "created_month"
        ) == [(None,)]


def test_compaction_shrinks_raw_table_without_changing_staging_output(
    spark, awkward_data, output
):
    raw = read_raw(spark, awkward_data, "raw_deals")
    raw_deals_compaction(spark, awkward_data, output)
    compacted = read_table(spark, f"{output}/raw_deals_compacted").select(raw.columns)
    assert compacted.count() < raw.distinct().count()
    assert compacted.exceptAll(raw).isEmpty()
    assert all("/extracted_month=" in file for file in compacted.inputFiles())
    assert_same_rows(stage_deals(compacted), stage_deals(raw))


def test_compaction_bounds_rows_per_task_for_skewed_months(spark, tmp_path, huge):
    rows_per_month = {"2026-01-01": 600, "2026-02-01": 50, "2026-03-01": 5, None: 100}
    rows = [
        make_deal_row(f"{month} {i}", month)
        for month, row_count in rows_per_month.items()
        for i in range(row_count)
    ]
    compacted = compact_raw_deals(
        read_raw(spark, write_tables(tmp_path, raw_deals=rows), "raw_deals")
    )
    counts_by_task = (
        compacted.withColumn("task", F.spark_partition_id())
        .groupBy("task", "extracted_month")
        .count()
    )
    task_sizes = collect_by_key(counts_by_task, "task", "count").values()
    assert (
        sum(task_sizes) == len(rows) and max(task_sizes) <= 2 * compaction.ROWS_PER_FILE
    )


def test_compaction_counts_duplicates_and_keeps_rows_missing_id_or_timestamp(
    spark, tmp_path, either_size
):
    duplicate = make_deal_row("1", "2026-03-02")
    null_id = make_deal_row(None)
    empty_id = make_deal_row("")
    undated = make_deal_row("2", "unknown")
    rows = [
        make_deal_row("1", "2026-01-05"),
        make_deal_row("1", None),
        *[duplicate] * 50,
        null_id,
        null_id,
        empty_id,
        undated,
    ]
    compacted = raw_deals_compaction(spark, write_tables(tmp_path, raw_deals=rows))
    assert collect_by_key(
        compacted, "airbyte_raw_id", "extracted_month", "first_extracted_at", "copies"
    ) == {
        duplicate["_airbyte_raw_id"]: (date(2026, 3, 1), parse_utc("2026-01-05"), 52),
        null_id["_airbyte_raw_id"]: (date(2026, 4, 1), parse_utc("2026-04-30"), 2),
        empty_id["_airbyte_raw_id"]: (date(2026, 4, 1), parse_utc("2026-04-30"), 1),
        undated["_airbyte_raw_id"]: (None, None, 1),
    }
