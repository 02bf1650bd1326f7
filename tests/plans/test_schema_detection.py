import json

import pytest

from martwright.plans.products import schema_detection
from martwright.plans.products.schema_detection import (
    evolve_columns,
    payload_field_profile,
    raw_schema_detection,
)
from tests.support.rows import (
    parse_utc,
    collect_by_key,
    collect_records,
    make_response_row,
    collect_sorted_tuples,
    write_tables,
)


def write_product_response(data_dir, *products: dict) -> str:
    return write_tables(
        data_dir, product_responses=[make_response_row("run", list(products))]
    )


def detected_types(df) -> dict[str, str]:
    return {name: dtype for name, dtype in df.dtypes if not name.startswith("_")}


def test_infers_narrowest_type_for_each_field(spark, tmp_path):
    payload = {
        "id": 1,
        "price": "2.5",
        "inStock": True,
        "since": "2026-01-01",
        "ean": "0042",
        "tags": ["a"],
    }
    df = raw_schema_detection(
        spark,
        write_product_response(
            tmp_path, {**payload, "size": {"width": 3}, "unset": None}
        ),
    )
    assert detected_types(df) == {
        "id": "bigint",
        "price": "double",
        "inStock": "boolean",
        "since": "timestamp",
        "ean": "string",
        "tags": "string",
        "size_width": "bigint",
    }
    (row,) = collect_records(df.select(*payload, "size_width", "_rescued"))
    assert row == {
        **payload,
        "price": 2.5,
        "since": parse_utc("2026-01-01"),
        "tags": '["a"]',
        "size_width": 3,
        "_rescued": None,
    }


def test_both_payload_shapes_map_to_same_columns(spark, tmp_path):
    responses = [
        make_response_row(
            "list", [{"image": "a", "rating": {"rate": 4.5, "count": 3}}]
        ),
        make_response_row(
            "object",
            {"products": [{"thumbnail": "b", "rating": 4, "stock": 7}]},
            rank=2,
        ),
    ]
    df = raw_schema_detection(
        spark, write_tables(tmp_path, product_responses=responses)
    )
    assert collect_by_key(df, "image", "rating_rate", "rating_count") == {
        "a": (4.5, 3),
        "b": (4.0, 7),
    }


def test_schema_mismatches_are_stored_in_rescued_column(spark, tmp_path):
    mismatched_fields = {"price": "on request", "Price": "1", "odd name": "x"}
    data = write_product_response(
        tmp_path,
        *({"id": i, "price": 1.5} for i in range(30)),
        {"id": 30, **mismatched_fields},
    )
    (row,) = collect_records(
        raw_schema_detection(spark, data).where("_rescued is not null")
    )
    assert (row["id"], row["price"]) == (30, None)
    assert {
        field["name"]: field["text"] for field in json.loads(row["_rescued"])
    } == mismatched_fields
    profile = collect_by_key(
        payload_field_profile(spark, data),
        "field_name",
        "detected_type",
        "value_count",
        "misfit_count",
    )
    assert profile["price"] == ("double", 31, 1)


def test_schema_drift_widens_types_and_retains_columns(spark, tmp_path, output):
    raw_schema_detection(
        spark,
        write_product_response(
            tmp_path / "first", {"id": 1, "price": 2, "weight": 0.5, "old": True}
        ),
        output,
    )
    drifted_data = write_product_response(
        tmp_path / "second", {"id": "A1", "price": 2.5, "weight": 1, "new": 1}
    )
    assert detected_types(raw_schema_detection(spark, drifted_data, output)) == {
        "id": "string",
        "price": "double",
        "weight": "double",
        "old": "boolean",
        "new": "bigint",
    }


def test_single_fractional_value_widens_integer_column(spark, tmp_path):
    df = raw_schema_detection(
        spark, write_product_response(tmp_path, *[{"price": 10}] * 30, {"price": 19.99})
    )
    assert collect_sorted_tuples(df.distinct(), "price", "_rescued") == [
        (10, None),
        (19.99, None),
    ]


def test_wide_payload_gets_one_column_per_field(spark, tmp_path):
    payload = {f"field{i}": i for i in range(250)}
    (row,) = collect_records(
        raw_schema_detection(spark, write_product_response(tmp_path, payload)).drop(
            "_ingested_at", "_source"
        )
    )
    assert row == payload | {"_rescued": None}


def test_rejects_schema_exceeding_max_columns(monkeypatch):
    monkeypatch.setattr(schema_detection, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="more than 2 fields"):
        evolve_columns({"a": "bigint"}, dict.fromkeys("bc", "double"))


def test_profile_lists_all_raw_fields_from_valid_responses(spark, tmp_path):
    fallback = make_response_row(
        "run",
        {"products": [{"brand": "x", "stock": 7, "unset": None, "size": {}}]},
        rank=2,
    )
    responses = [
        make_response_row("run", [{"id": 1}]),
        fallback,
        fallback,
        make_response_row("run", [{"lost": 1}], http_status=500),
    ]
    profile = payload_field_profile(
        spark, write_tables(tmp_path, product_responses=responses)
    )
    assert collect_by_key(
        profile,
        "field_name",
        "source_rank",
        "detected_type",
        "value_count",
        "null_count",
    ) == {
        "id": (1, "bigint", 1, 0),
        "brand": (2, "string", 1, 0),
        "stock": (2, "bigint", 1, 0),
        "unset": (2, None, 0, 1),
        "size": (2, None, 0, 1),
    }
