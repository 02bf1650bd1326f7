import pytest

from martwright.defaults import RUN_AT
from martwright.operators.data_tests import not_null
from martwright.plans.deals import job as deal_job
from martwright.plans.deals.job import DealJob, deal_elt_run
from tests.support.faults import InjectedError, failing_commits
from tests.support.rows import (
    parse_utc,
    collect_by_key,
    make_deal_row,
    make_raw_df,
    collect_sorted_tuples,
    write_tables,
)

DEALS = [
    make_deal_row(
        "old",
        "2026-03-01",
        created_at="2025-01-01",
        amount="100",
        deal_stage_probability="0.5",
    ),
    make_deal_row("recent", "2026-03-01", amount="20"),
    make_deal_row(
        "incomplete", "2026-03-01", created_at="2024", pipeline_id=None, amount="3"
    ),
    make_deal_row(None, "2026-03-01"),
]


@pytest.fixture
def raw(spark):
    return make_raw_df(spark, "raw_deals", DEALS)


def get_non_passing_statuses(outcomes: dict) -> dict[str, str]:
    """Return the status of each step whose status is not "pass"."""
    return {
        step: outcome.status
        for step, outcome in outcomes.items()
        if outcome.status != "pass"
    }


def test_job_resumes_after_crash_and_writes_each_table_once(raw, output):
    with failing_commits("sales_mart"), pytest.raises(InjectedError):
        DealJob(raw, output, RUN_AT).run()

    job = DealJob(raw, output, RUN_AT)
    assert get_non_passing_statuses(job.run()) == {"freshness": "warn"}
    tables = [
        job.staged,
        job.quarantine,
        job.monthly_mart,
        job.sales_mart,
        job.snapshot.table,
    ]
    assert {table.latest().version for table in tables} == {1}
    assert collect_by_key(
        job.written_totals(),
        "table_name",
        "row_count",
        "deal_count",
        "total_value",
        "weighted_value",
    ) == {
        "quarantine": (2, 2, 3, 0),
        "monthly_mart": (2, 2, 120, 50),
        "sales_mart": (2, 2, 120, 50),
        "snapshot": (3, 3, None, None),
    }
    assert collect_by_key(job.quarantine.read(), "deal_id", "failed_tests") == {
        None: ["not_null(deal_id)"],
        "incomplete": ["not_null(pipeline_id)", "not_null(created_month)"],
    }


def test_incremental_run_adds_snapshot_version_and_warns_on_stale_months(
    spark, raw, output
):
    DealJob(raw, output, RUN_AT).run()
    updated_deal = make_deal_row(
        "old",
        "2026-05-02",
        created_at="2025-01-01",
        amount="200",
        deal_stage_probability="0.5",
    )
    updated_raw = make_raw_df(spark, "raw_deals", [*DEALS, updated_deal])

    job = DealJob(updated_raw, output, parse_utc("2026-05-03"), incremental=True)

    assert get_non_passing_statuses(job.run()) == {"reconcile": "warn"}
    versions = job.snapshot.read().where("deal_id = 'old'")
    assert collect_sorted_tuples(versions, "amount", "valid_to") == [
        (100, parse_utc("2026-05-02")),
        (200, None),
    ]


def test_failed_data_test_skips_downstream_steps(
    spark, raw, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(deal_job, "MONTHLY_MART_TESTS", not_null("win_rate"))
    outcomes = DealJob(raw, output, parse_utc("2026-03-02")).run()
    assert get_non_passing_statuses(outcomes) == {
        "monthly_mart": "fail",
        "reconcile": "skipped",
    }
    with pytest.raises(RuntimeError, match="win_rate"):
        deal_elt_run(
            spark,
            write_tables(tmp_path / "data", raw_deals=DEALS),
            output,
            parse_utc("2026-03-02"),
        )
