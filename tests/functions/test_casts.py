"""Tests for the cast functions. The malformed inputs are synthetic."""

from decimal import Decimal

from martwright.functions import casts
from tests.support.rows import parse_utc, evaluate_column_function


def assert_cast_results(
    spark, cast_fn, expected: dict, source_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, cast_fn, expected, source_type),
            )
        )
        == expected
    )


def test_text_to_timestamp_applies_offsets_and_defaults_to_utc(spark):
    expected = {
        "2024-02-29": parse_utc("2024-02-29"),
        "  2024-02-29  ": parse_utc("2024-02-29"),
        "2024-03-10 02:30:00": parse_utc("2024-03-10T02:30:00"),
        "2024-03-10T02:30:00.5 ": parse_utc("2024-03-10T02:30:00.5"),
        "2024-03-10T02:30:00.123456Z": parse_utc("2024-03-10T02:30:00.123456"),
        "2024-01-01T05:29:59+05:30": parse_utc("2023-12-31T23:59:59"),
        "1969-12-31T23:00:00-08:00": parse_utc("1970-01-01T07:00:00"),
    }
    assert_cast_results(spark, casts.text_to_timestamp, expected)


def test_text_to_timestamp_returns_null_for_ambiguous_or_invalid_input(spark):
    invalid = [
        None,
        "",
        "10:00",
        "2024",
        "2024-02",
        "2024-2-3",
        "2023-02-29",
        "1700000000000",
        "now",
        "epoch",
    ]
    invalid += [
        "2024-01-01T10:00",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:00.1234567",
        "2024-01-01\n",
    ]
    invalid += [
        "2024-01-01T10:00:00 UTC",
        "2024-01-01T10:00:00+0530",
        "2024-01-01T10:00:00+99:00",
    ]
    assert_cast_results(spark, casts.text_to_timestamp, dict.fromkeys(invalid))


def test_text_to_decimal_rounds_half_away_from_zero_at_nine_places(spark):
    expected = {
        " +12.50 ": "12.5",
        ".5": "0.5",
        "5.": "5",
        "1.5E3": "1500",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "0.00000000049999999999999999999999999999999999999": "0",
        "9" * 29 + ".9999999994": "9" * 29 + ".999999999",
        "1e-99999999": "0",
        "0e40": "0",
    }
    assert_cast_results(
        spark,
        casts.text_to_decimal,
        {text: Decimal(value) for text, value in expected.items()},
    )


def test_text_to_decimal_returns_null_for_invalid_input_or_overflow(spark):
    invalid = [
        None,
        "",
        ".",
        "-",
        "NaN",
        "Infinity",
        "$500",
        "1,200.50",
        "1e",
        "1d",
        "\t1",
        "١٢",
    ]
    out_of_range = ["1e29", "1e40", "1e99999999", "9" * 29 + ".9999999995"]
    assert_cast_results(
        spark, casts.text_to_decimal, dict.fromkeys(invalid + out_of_range)
    )


def test_text_to_bigint_accepts_only_64_bit_integers(spark):
    valid = {" 3 ": 3, "+007": 7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = dict.fromkeys([None, "", "3.0", "1e3", "3L", "3\n", str(2**63)])
    assert_cast_results(spark, casts.text_to_bigint, valid | invalid)


def test_text_to_double_accepts_only_finite_numbers(spark):
    invalid = dict.fromkeys(
        [None, "NaN", "inf", "1e999", "1.5f", "0x1p3", "on request"]
    )
    assert_cast_results(
        spark, casts.text_to_double, {"12.50": 12.5, " -1e2 ": -100.0} | invalid
    )


def test_text_to_boolean_accepts_only_true_and_false(spark):
    invalid = dict.fromkeys([None, "", "yes", "t", "1", " true", "true\n"])
    assert_cast_results(
        spark,
        casts.text_to_boolean,
        {"true": True, "TRUE": True, "False": False} | invalid,
    )


def test_double_to_decimal_uses_shortest_representation(spark):
    expected = {
        1.005: Decimal("1.005"),
        5e-10: Decimal("1e-9"),
        99.9999999995: Decimal(100),
        2e23: Decimal("2e23"),
    }
    invalid = dict.fromkeys([None, float("nan"), float("inf"), 1e30])
    assert_cast_results(spark, casts.double_to_decimal, expected | invalid, "double")


def test_double_to_bigint_rounds_half_away_from_zero(spark):
    expected = {7.0: 7, 2.5: 3, -2.5: -3, 0.49999999999999994: 0, 9e18: 9 * 10**18}
    invalid = dict.fromkeys([None, float("nan"), float("-inf"), 1e19])
    assert_cast_results(spark, casts.double_to_bigint, expected | invalid, "double")
