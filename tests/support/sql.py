"""Run a query's reference SQL in DuckDB and compare the result with Spark's."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.definitions import load_sql_definition
from martwright.sources.raw import SCHEMAS, raw_path


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run ``<name>.sql`` against the raw tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"create view {table_name} as select * from '{raw_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(load_sql_definition(name)))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), repr(
            [f"{value:.6g}" if isinstance(value, float) else None for value in row]
        )

    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared with a small tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected.select(actual.column_names))
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
