"""Tests for payload validation and parsing. All responses, including malformed ones, are synthetic."""

import pytest

from martwright.sources.payloads import flatten_rating, explode_products, with_verdict
from tests.support.rows import (
    collect_by_key,
    make_raw_df,
    make_api_product,
    make_response_row,
    collect_sorted_tuples,
)

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '[{"id":1}',
    "[][]",
    "[],[]",
    "[{'id':1}]",
    '[{"id":NaN}]',
    '[]}{"a":1',
]
LIST_VERDICTS = {
    "[]": ("ok", 0),
    '\n[ {},\n{"id":[1],"rating":7} ]\n': ("ok", 2),
    **dict.fromkeys(["null", "7", '""', "{}", '{"products":[]}'], ("bad_shape", None)),
    **dict.fromkeys(["[null]", "[{},7]", '[""]', "[[]]"], ("bad_shape", None)),
}
OBJECT_VERDICTS = {
    **dict.fromkeys(
        ["{}", '{"Products":7}', '{"products":[]}', '{"page":{"products":null}}'],
        ("ok", 0),
    ),
    '{"total":2,"products":[{},{"id":"x"}]}': ("ok", 2),
    **dict.fromkeys(
        ["null", "7", "[]", "[{}]", '[{"products":[]}]'], ("bad_shape", None)
    ),
    **{
        f'{{"products":{value}}}': ("bad_shape", None)
        for value in ("null", "{}", '""', '"[]"', "[7]", "[{},null]")
    },
}


@pytest.mark.parametrize(
    ("shape", "verdicts"), [("list", LIST_VERDICTS), ("object", OBJECT_VERDICTS)]
)
def test_validates_body_against_expected_payload_shape(spark, shape, verdicts):
    expected = verdicts | dict.fromkeys(MALFORMED_BODIES, ("bad_json", None))
    responses = make_raw_df(
        spark,
        "product_responses",
        [make_response_row("run", body, payload_shape=shape) for body in expected],
    )
    assert (
        collect_by_key(with_verdict(responses), "body", "verdict", "product_count")
        == expected
    )


def test_validates_http_status_before_body(spark):
    rows = [
        make_response_row("run", "[]", http_status=status)
        for status in (None, 399, 400)
    ]
    rows.append(make_response_row("run", "[]", payload_shape="List"))
    verdicts = collect_by_key(
        with_verdict(make_raw_df(spark, "product_responses", rows)),
        "http_status",
        "verdict",
    )
    assert verdicts == {
        None: "no_answer",
        200: "bad_shape",
        399: "ok",
        400: "http_error",
    }


def collect_products(spark, rows: list[dict], *columns: str) -> list[tuple]:
    products = flatten_rating(
        explode_products(make_raw_df(spark, "product_responses", rows), "response_id")
    )
    return [
        row[2:]
        for row in collect_sorted_tuples(
            products, "response_id", "element_no", *columns
        )
    ]


def test_both_payload_shapes_map_to_same_columns(spark):
    rows = [
        make_response_row(
            "run",
            [
                make_api_product(
                    1,
                    image="a.jpg",
                    thumbnail="no",
                    rating={"rate": 4.5, "count": 9},
                    stock=1,
                )
            ],
        ),
        make_response_row(
            "run",
            {
                "products": [
                    make_api_product(
                        1, image="no", thumbnail="a.jpg", rating=4.5, stock=9
                    )
                ]
            },
            rank=2,
        ),
    ]
    assert (
        collect_products(spark, rows, "id", "image", "rating_rate", "rating_count")
        == [(1, "a.jpg", 4.5, 9.0)] * 2
    )


def test_unparseable_field_becomes_null_without_affecting_other_fields(spark):
    products = [
        {"rating": 4.5, "id": "7", "title": 'Say "hi"\né', "price": "12.50"},
        {
            "rating": [{"rate": 2}],
            "id": 1.5,
            "title": {"en": ["x"]},
            "price": "on request",
        },
        {
            "rating": {"rate": "4", "count": {}},
            "id": 2**63,
            "title": True,
            "price": [1],
        },
        {"rating": "", "ID": 1},
    ]
    assert collect_products(
        spark,
        [make_response_row("run", products)],
        "id",
        "title",
        "price",
        "rating_rate",
        "rating_count",
    ) == [
        (7, 'Say "hi"\né', 12.5, None, None),
        (None, '{"en":["x"]}', None, None, None),
        (None, "true", None, 4.0, None),
        (None, None, None, None, None),
    ]


def test_preserves_number_formatting_in_string_fields(spark):
    json_values = [
        "1.50",
        "1e3",
        "1e400",
        "12345678901234567890.123",
        '{"size":[2.50,"1.50"]}',
    ]
    json_arrays = [
        f'[{{"id":7,"title": {text},"image":{text},"thumbnail":{text},"price":15.0e-1}}]'
        for text in json_values
    ]
    rows = [make_response_row("run", products) for products in json_arrays]
    rows += [
        make_response_row("run", f'{{"products":{products}}}', rank=2)
        for products in json_arrays
    ]
    assert (
        collect_products(spark, rows, "id", "title", "image", "price")
        == [(7, text, text, 1.5) for text in json_values] * 2
    )
