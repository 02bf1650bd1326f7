from datetime import UTC, date, datetime, timedelta

import pytest

from martwright import queries
from martwright.cli import main, parse_query_arguments
from tests.support.rows import (
    parse_utc,
    make_deal_row,
    make_raw_df,
    make_api_product,
    make_response_row,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data(tmp_path):
    tables = {
        "raw_deals": [make_deal_row("1", amount="42")],
        "product_responses": [make_response_row("run", [make_api_product(1)])],
    }
    return write_tables(tmp_path / "data", **tables)


def test_lists_all_queries(capsys):
    assert main(["list"]) == 0
    assert set(queries.QUERIES) <= set(capsys.readouterr().out.split())


def test_exit_status_reports_job_failure(data, output, capsys):
    command = [
        "products",
        "--data",
        data,
        "--output",
        output,
        "--retry-delay",
        "0",
        "--run-at",
    ]
    assert main([*command, "2026-05-01"]) == 0
    assert main([*command, "2026-07-01"]) == 1
    assert "raw_products is 62.0 days old" in capsys.readouterr().out

    assert main(["unused", "--output", output]) == 0
    (unused_path,) = capsys.readouterr().out.split()
    assert unused_path.startswith(f"{output}/raw_products/write=00000001")


@pytest.mark.parametrize(
    ("condition", "status"),
    [("amount = 42", 0), ("amount > 42", 1), ("closed_amount > 0", 1)],
)
def test_require_condition_must_hold_for_every_row(data, condition, status):
    statement = "select amount, closed_amount from enriched_deals join raw_deals on id = deal_id"
    assert main(["sql", "--data", data, statement, "--require", condition]) == status


def test_deals_job_reads_stream_output_and_publishes_tables_for_sql(
    spark, tmp_path, output, capsys
):
    landing_dir = str(tmp_path / "landing")
    stream_output_dir = str(tmp_path / "live")
    make_raw_df(
        spark,
        "raw_deals",
        [make_deal_row("1", "2026-01-01", amount="1"), make_deal_row("1", amount="42")],
    ).write.parquet(landing_dir)
    assert (
        main(
            [
                "stream",
                "latest_deals",
                "--landing",
                landing_dir,
                "--output",
                stream_output_dir,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "deals",
                "--current",
                f"{stream_output_dir}/current_deals",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                "--output",
                output,
                "select sum(total_pipeline_value) from monthly_mart",
            ]
        )
        == 0
    )
    assert "42.000000000" in capsys.readouterr().out


def test_query_accepts_parameters_and_saves_result(spark, data, output):
    assert (
        main(
            [
                "query",
                "enriched_deals",
                "--data",
                data,
                "--set",
                "run_at=2026-01-20",
                "--save",
                output,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(output), "deal_age_days") == [(5,)]


def test_parameter_types_are_inferred_from_defaults():
    assert parse_query_arguments(queries.forecast_backtest, ["first=2025-01-01"]) == {
        "first": date(2025, 1, 1)
    }
    assert parse_query_arguments(queries.stream_run_alerts, ["gap=3600"]) == {
        "gap": timedelta(hours=1)
    }
    assert parse_query_arguments(
        queries.deal_snapshot,
        ["output=a=b", "run_times=2026-01-01,2026-02-01T01:00+01:00"],
    ) == {
        "output": "a=b",
        "run_times": (parse_utc("2026-01-01"), parse_utc("2026-02-01")),
    }


def test_unknown_parameter_error_lists_valid_parameters(data):
    with pytest.raises(SystemExit, match="it takes: count"):
        main(["query", "run_log_report", "--data", data, "--set", "rows=3"])


def test_query_run_time_defaults_to_now(spark, data, output):
    started_at = datetime.now(UTC)
    assert main(["query", "monthly_mart", "--data", data, "--save", output]) == 0
    assert (
        started_at
        <= collect_sorted_tuples(spark.read.parquet(output), "mart_updated_at")[0][0]
        <= datetime.now(UTC)
    )


def test_ingest_fails_without_usable_response(empty_data):
    assert main(["query", "product_ingest", "--data", empty_data]) == 1
