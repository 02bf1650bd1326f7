"""Tests for company name matching. All company names are fictional."""

import random
import string

import pytest
from pyspark.sql import functions as F

from martwright.plans.deals.enrichment import resolve_company_id
from martwright.plans.deals.staging import stg_deals
from martwright.plans.predictions.name_matching import (
    company_name_matching,
    suggest_companies,
)
from tests.support.rows import collect_by_key, make_deal_row, write_tables


def test_matches_names_by_highest_priority_rule(spark, tmp_path):
    known_companies = [
        ("Zorvath Müller Ltd", "1"),
        ("Quillam", "2"),
        ("Quillam", "2"),
        ("Quillam", "3"),
        ("Vex", "4"),
    ]
    expected = {
        " ZORVATH muller, ltd. ": ("1", "same_name", False),
        "Müller & Zorvath GmbH": ("1", "same_words", False),
        "Zorvaht Muller": ("1", "one_typo", False),
        "Quillam": ("2", "same_name", True),
        "Vax": (None, None, None),
        "Ltd": (None, None, None),
        "???": (None, None, None),
    }
    rows = [
        make_deal_row(f"known-{i}", company_name=name, primary_company_id=company_id)
        for i, (name, company_id) in enumerate(known_companies)
    ]
    rows += [make_deal_row(name, company_name=name) for name in [*expected, " "]]
    suggestions = company_name_matching(spark, write_tables(tmp_path, raw_deals=rows))
    assert (
        collect_by_key(
            suggestions, "deal_id", "suggested_company_id", "match_rule", "is_ambiguous"
        )
        == expected
    )


def test_suggests_company_for_every_deal_with_high_frequency_name(
    spark, tmp_path, huge
):
    rows = [
        make_deal_row(
            str(i), company_name="Quillam", primary_company_id="1" if i < 50 else None
        )
        for i in range(150)
    ]
    suggestions = company_name_matching(spark, write_tables(tmp_path, raw_deals=rows))
    expected = {str(i): ("1", 50) for i in range(50, 150)}
    assert (
        collect_by_key(
            suggestions, "deal_id", "suggested_company_id", "supporting_deals"
        )
        == expected
    )


def test_recovers_masked_company_ids(spark, sample_data):
    deals = stg_deals(spark, str(sample_data / "sf0.1"))
    is_masked = F.xxhash64("deal_id") % 10 == 0
    ground_truth = collect_by_key(
        deals.where(is_masked).withColumn("company", resolve_company_id()),
        "deal_id",
        "company",
    )
    id_columns = ("primary_company_id", "primary_company_id_from_array")
    suggestions = suggest_companies(
        deals.withColumns(
            {column: F.when(~is_masked, F.col(column)) for column in id_columns}
        )
    )

    predicted = collect_by_key(suggestions, "deal_id", "suggested_company_id")
    masked_ids = [deal_id for deal_id in predicted if ground_truth.get(deal_id)]
    matched_ids = [deal_id for deal_id in masked_ids if predicted[deal_id]]
    assert len(matched_ids) > 0.85 * len(masked_ids) > 500
    assert sum(
        predicted[deal_id] == ground_truth[deal_id] for deal_id in matched_ids
    ) > 0.95 * len(matched_ids)


def test_matches_single_typo_at_either_end_of_long_name(spark, tmp_path):
    name = "".join(random.Random(1).choices(string.ascii_lowercase, k=100_000))
    misspellings = {"dropped": name[1:], "added": name + "é", "two": f"00{name}"}
    rows = [make_deal_row("known", company_name=name, primary_company_id="1")]
    rows += [
        make_deal_row(deal_id, company_name=text)
        for deal_id, text in misspellings.items()
    ]
    suggestions = company_name_matching(spark, write_tables(tmp_path, raw_deals=rows))
    assert collect_by_key(suggestions, "deal_id", "match_rule", "similarity") == {
        "dropped": ("one_typo", pytest.approx(1, abs=0.01)),
        "added": ("one_typo", pytest.approx(1, abs=0.01)),
        "two": (None, None),
    }
