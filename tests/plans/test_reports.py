"""Tests for the history and sales reports, using handcrafted deals with results that are easy to verify."""

from datetime import date

import pytest

from martwright import queries
from tests.support.rows import (
    parse_utc,
    collect_by_key,
    make_deal_row,
    make_api_product,
    make_response_row,
    collect_sorted_tuples,
    write_tables,
)

WON = {"is_closed": "true", "is_closed_won": "true"}
LOST = {"is_closed": "true", "is_closed_lost": "true"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *rows: query(
        spark, write_tables(tmp_path, raw_deals=list(rows))
    )


def test_late_arriving_row_follows_event_time_in_history_but_overrides_staging(run):
    rows = [
        make_deal_row("1", "2026-01-01", updated_at="2026-01-01"),
        make_deal_row("1", "2026-03-01", updated_at="2026-03-01"),
        make_deal_row("1", "2026-04-01", updated_at="2026-02-01"),
    ]
    assert collect_sorted_tuples(
        run(queries.deal_history, *rows), "version_no", "valid_from", "valid_to"
    ) == [
        (1, parse_utc("2026-01-01"), parse_utc("2026-02-01")),
        (2, parse_utc("2026-02-01"), parse_utc("2026-03-01")),
        (3, parse_utc("2026-03-01"), None),
    ]
    overrides = run(queries.late_row_overrides, *rows)
    assert collect_sorted_tuples(overrides, "staged_edited_at", "hidden_versions") == [
        (parse_utc("2026-02-01"), 1)
    ]


def test_field_changes_ignore_formatting_differences(run):
    amounts = ["1500", "1.5e3", "0", "n/a"]
    rows = (
        make_deal_row("1", f"2026-01-0{day}", amount=amount)
        for day, amount in enumerate(amounts, start=1)
    )
    assert collect_sorted_tuples(
        run(queries.deal_field_changes, *rows), "changed_at", "old_value", "new_value"
    ) == [
        (parse_utc("2026-01-03"), "1500.000000000", "0.000000000"),
        (parse_utc("2026-01-04"), "0.000000000", None),
    ]


def test_waterfall_reconciles_opening_and_closing_balances(run):
    period_start = "2026-01-01"
    period_end = "2026-04-01"
    waterfall = run(
        queries.open_value_waterfall,
        make_deal_row("new", period_end, amount="1"),
        make_deal_row("too_late", "2026-04-01T00:00:01", amount="9999"),
        make_deal_row("grown", period_start, amount="10"),
        make_deal_row("grown", period_end, amount="30"),
        make_deal_row("won", period_start, amount="100"),
        make_deal_row("won", period_end, amount="150", **WON),
        make_deal_row("reopened", period_start, **LOST),
        make_deal_row("reopened", period_end, amount="1000"),
    )
    assert collect_by_key(waterfall, "movement", "deals", "amount") == {
        "start": (2, 110),
        "new": (1, 1),
        "reopened": (1, 1000),
        "increased": (1, 20),
        "won": (1, -100),
        "end": (3, 1031),
        **dict.fromkeys(["decreased", "lost", "closed_other"], (0, 0)),
    }


def test_monthly_growth_is_null_after_month_without_deals(run):
    amounts_by_month = {
        "2025-04": "50",
        "2026-01": "100",
        "2026-02": "150",
        "2026-04": "200",
    }
    rows = (
        make_deal_row(month, created_at=f"{month}-01", amount=amount)
        for month, amount in amounts_by_month.items()
    )
    trend = collect_by_key(
        run(queries.monthly_trend, *rows),
        "created_month",
        "month_growth",
        "year_growth",
        "running_value",
    )
    assert (trend[date(2026, 2, 1)], trend[date(2026, 4, 1)]) == (
        (0.5, None, 300),
        (None, 3, 500),
    )


def test_account_groups_link_staged_deals_transitively_by_company_and_contact(run):
    groups = run(
        queries.account_groups,
        make_deal_row("a", primary_company_id="7", amount="1"),
        make_deal_row(
            "b", company_ids_json="[7]", contact_ids_json='["x"]', amount="2"
        ),
        make_deal_row(
            "c", contact_ids_json='["y","x"]', line_items_json='["item"]', amount="4"
        ),
        make_deal_row("d", contact_ids_json='["7"]', line_items_json='["item"]'),
        make_deal_row("e", "2026-01-01", primary_company_id="7"),
        make_deal_row("e", primary_company_id=""),
    )
    assert collect_by_key(
        groups, "deal_id", "group_id", "group_deals", "group_value"
    ) == {
        **dict.fromkeys("abc", ("a", 3, 7)),
        "d": ("d", 1, 0),
        "e": ("e", 1, 0),
    }


def test_deal_with_latest_or_unknown_generation_is_not_reported_deleted(run):
    generations_by_deal = {
        "deleted": ["1", "2"],
        "back": ["1", "3"],
        "late_row": ["3", "2"],
        "unknown": ["n/a", "1"],
    }
    rows = (
        make_deal_row(deal_id, airbyte_generation_id=generation)
        for deal_id, generations in generations_by_deal.items()
        for generation in generations
    )
    assert collect_sorted_tuples(run(queries.deleted_deals, *rows), "deal_id") == [
        ("deleted",)
    ]


def test_splits_deal_credit_equally_between_co_owners(run):
    assignments = run(
        queries.deal_assignments,
        make_deal_row(
            "1", hubspot_owner_id="7", all_owner_ids="8; 7;;8", all_team_ids="9"
        ),
    )
    assert collect_sorted_tuples(
        assignments, "kind", "assignee_id", "is_primary", "credit_share"
    ) == [
        ("owner", "7", True, 0.5),
        ("owner", "8", False, 0.5),
        ("team", "9", False, 1),
    ]


@pytest.mark.parametrize("latest", [2, 4])
def test_deal_missing_from_latest_generation_is_reported_deleted(
    spark, tmp_path, latest
):
    generations = [("gone", latest - 1), ("live", latest - 1), ("live", latest)]
    rows = [
        make_deal_row(deal_id, airbyte_generation_id=str(generation))
        for deal_id, generation in generations
    ]
    assert collect_sorted_tuples(
        queries.deleted_deals(spark, write_tables(tmp_path, raw_deals=rows)), "deal_id"
    ) == [("gone",)]


def test_company_dimension_uses_most_frequent_name_from_primary_deals(spark, tmp_path):
    # The company names are fictional.
    company_names = [
        ("1", "Zed"),
        ("1", "Zed"),
        ("1", "Vex Ltd"),
        ("1", "VEX  ltd"),
        ("1", "vex ltd "),
        ("2", "Vex Ltd"),
    ]
    rows = [
        make_deal_row(str(i), primary_company_id=company_id, company_name=name)
        for i, (company_id, name) in enumerate(company_names)
    ]
    rows.append(
        make_deal_row(
            "shared",
            company_ids_json='["2", 3, "2"]',
            company_name="",
            company_code="V",
        )
    )
    companies = queries.company_dimension(spark, write_tables(tmp_path, raw_deals=rows))
    assert collect_sorted_tuples(companies, *companies.columns) == [
        ("1", "VEX  ltd", "vex ltd", None, 5, 5, 1),
        ("2", "Vex Ltd", "vex ltd", "V", 2, 2, 1),
        ("3", None, None, None, 1, 0, 0),
    ]


def test_compares_sources_only_for_runs_where_both_responded(spark, tmp_path):
    fallback_products = [
        make_api_product(2, category=" KITCHEN"),
        make_api_product(3, price=1, stock=4),
        make_api_product(4),
    ]
    responses = [
        make_response_row(
            "both", [make_api_product(1), make_api_product(2), make_api_product(3)]
        ),
        make_response_row("both", {"products": fallback_products}, rank=2),
    ]
    data = write_tables(
        tmp_path,
        product_responses=[*responses, make_response_row("one", [make_api_product(5)])],
    )
    assert collect_by_key(
        queries.source_comparison(spark, data),
        "product_id",
        "outcome",
        "differing_fields",
    ) == {
        1: ("only_primary", None),
        2: ("same", None),
        3: ("different", "product_price,rating_count"),
        4: ("only_fallback", None),
    }
