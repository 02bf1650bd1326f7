"""Tests for the JSON functions. The malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F

from martwright.functions.json import (
    first_scalar,
    is_json,
    object_entries,
    value_kind,
    value_text,
)
from tests.support.rows import evaluate_column_function


def is_valid_json(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_is_json_matches_strict_parser(spark):
    rng = random.Random(1)
    texts = [
        "",
        " ",
        "null",
        "1,2",
        "1],[2",
        "[]]",
        "{}{}",
        "[NaN]",
        "['a']",
        "[01]",
        '["\t"]',
        "[1,]",
        "/**/1",
    ]
    documents = [
        '{"a":[1,-2.5e3,"x\\"y"],"b":{"c":null}}',
        '[true, "\\u00e9", []]',
        '"text"',
        "17",
    ]
    for _ in range(3_000):
        chars = list(rng.choice(documents))
        for _ in range(rng.randrange(3)):
            chars[rng.randrange(len(chars))] = rng.choice(["", *'"\\,:[]} \n0'])
        texts.append("".join(chars))
    results = evaluate_column_function(spark, is_json, texts, "string")
    assert [
        text for text, result in zip(texts, results) if result != is_valid_json(text)
    ] == []
    assert evaluate_column_function(spark, is_json, [None], "string") == [False]


def test_first_scalar_returns_first_element_only_if_scalar(spark):
    scalar_cases = {
        '["17","18"]': "17",
        '[""]': "",
        " [ 17 , 18 ] ": "17",
        "[true]": "true",
        **{
            f"[ {number}, -7, 2.50]": number
            for number in ("1.50", "1e3", "1e400", "-0", "-0.10E+2", "10")
        },
        '["null"]': "null",
        '["[1]"]': "[1]",
        '["$5"]': "$5",
        '["a\\"b\\n\\u00e9"]': 'a"b\né',
    }
    null_cases = [
        None,
        "",
        "[]",
        "[null]",
        '[["17"]]',
        '[{"id":17}]',
        '{"id":17}',
        '"17"',
        '["17"',
        '["17"] x',
        '["17",]',
    ]
    expected = scalar_cases | dict.fromkeys(null_cases)
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, first_scalar, expected, "string"),
            )
        )
        == expected
    )


def test_object_entries_distinguishes_types_and_keeps_last_duplicate_key(spark):
    def describe_entries(text):
        return F.transform(
            object_entries(text),
            lambda entry: F.array(
                value_text(entry.key), value_kind(entry.value), value_text(entry.value)
            ),
        )

    document = '{"a":1,"b.c":null,"\\u0061":"1","A":true,"list":["x"],"nested":{"k":"v"},"quoted":"{}","z":7}'
    assert evaluate_column_function(
        spark, describe_entries, [document, "{}", "[1]", '{"a":'], "string"
    ) == [
        [
            ["A", "boolean", "true"],
            ["a", "string", "1"],
            ["b.c", "null", None],
            ["list", "array", '["x"]'],
            ["nested", "object", '{"k":"v"}'],
            ["quoted", "string", "{}"],
            ["z", "number", "7"],
        ],
        [],
        None,
        None,
    ]


def test_long_escaped_strings_are_not_truncated(spark):
    text = 'a"\\' * 100_000
    assert evaluate_column_function(
        spark, first_scalar, [json.dumps([text])], "string"
    ) == [text]


def test_numeric_literals_are_preserved_at_any_depth(spark):
    def describe_values(text):
        return F.transform(
            object_entries(text),
            lambda entry: F.array(value_kind(entry.value), value_text(entry.value)),
        )

    nested = '[10,-0,"\\",1.50",{"1.0":1e400},true]'
    (actual,) = evaluate_column_function(
        spark, describe_values, [f'{{"a":1.50,"b":{nested},"c":"x:1.50"}}'], "string"
    )
    assert actual == [["number", "1.50"], ["array", nested], ["string", "x:1.50"]]
