from martwright.functions.text import first_filled, name_key, trimmed_lower
from tests.support.rows import evaluate_column_function


def test_trimmed_lower_strips_only_leading_and_trailing_whitespace(spark):
    texts = ["\t Home  Décor\xa0\n", "ПОСУДА", " ", None]
    assert evaluate_column_function(spark, trimmed_lower, texts, "string") == [
        "home  décor",
        "посуда",
        "",
        None,
    ]


def test_name_key_normalizes_case_and_whitespace(spark):
    assert evaluate_column_function(
        spark, name_key, ["Roof job", " ROOF\t job\n"], "string"
    ) == ["roof job", "roof job"]


def test_first_filled_skips_null_and_empty_strings(spark):
    pairs = [("a", "b"), ("", "b"), (None, "b"), (" ", "b"), ("", None)]
    assert evaluate_column_function(spark, first_filled, pairs, "string", "string") == [
        "a",
        "b",
        "b",
        " ",
        None,
    ]
