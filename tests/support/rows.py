"""Build synthetic raw rows and tables for tests."""

import itertools
import json
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.raw import DEAL_FIELDS, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}
_RAW_NAMES = {field.staged: field.raw for field in DEAL_FIELDS}
_id_counter = itertools.count(1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_deal_row(
    deal_id: str | None,
    extracted_at: str | None = "2026-04-30",
    **overrides: str | None,
) -> dict:
    """Build a raw deal row. Overrides are string values keyed by staging column name."""
    staged_values = {
        "airbyte_raw_id": f"record-{next(_id_counter):06d}",
        "airbyte_extracted_at": extracted_at,
        "deal_id": deal_id,
        "created_at": "2026-01-15",
        "pipeline_id": "direct",
        "deal_stage_id": "talk",
        **overrides,
    }
    return {_RAW_NAMES[name]: value for name, value in staged_values.items()}


def make_product_row(
    product_id: int | None, ingested_at: str = "2026-04-30", **overrides
) -> dict:
    """Build a raw product row."""
    defaults = {
        "title": "Kettle",
        "price": 20.0,
        "category": "kitchen",
        "_source": "product_feed",
    }
    return {
        "id": product_id,
        "_ingested_at": parse_utc(ingested_at),
        **defaults,
        **overrides,
    }


def make_api_product(product_id: int, **overrides) -> dict:
    """Build a product as it appears in an API payload."""
    return {
        "id": product_id,
        "title": "Kettle",
        "price": 20.0,
        "category": "kitchen",
        **overrides,
    }


def make_response_row(
    run_id: str, body, rank: int = 1, received_at: str = "2026-04-30", **overrides
) -> dict:
    """Build a raw API response row. The primary source should return a list and the fallback an object."""
    return {
        "response_id": next(_id_counter),
        "run_id": run_id,
        "source_rank": rank,
        "payload_shape": "list" if rank == 1 else "object",
        "requested_at": parse_utc(received_at),
        "received_at": parse_utc(received_at),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def make_log_row(run_id: str, status: str, completed_at: str, **overrides) -> dict:
    """Build an ingestion run log row."""
    defaults = {
        "source_name": "public_product_api",
        "target_table": "shop.products",
        "rows_loaded": 1,
    }
    timestamps = {
        "started_at": parse_utc(completed_at),
        "completed_at": parse_utc(completed_at),
    }
    return {"run_id": run_id, "status": status, **defaults, **timestamps, **overrides}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema, filling missing columns with nulls."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    )


def make_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with a raw table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables to a data directory. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple if several columns are given. Keys must be unique."""
    records = collect_records(df.select(key, *columns))
    values_by_key = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in records
    }
    assert len(values_by_key) == len(records), f"{key} is not unique"
    return values_by_key


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = (
        tuple(row[name] for name in columns)
        for row in collect_records(df.select(*columns))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[..., Column],
    inputs: Iterable,
    *input_types: str,
) -> list:
    """Evaluate a column function on each input. If several types are given, each input is a tuple."""
    rows = [value if len(input_types) > 1 else (value,) for value in inputs]
    df = make_df(
        spark,
        rows,
        ", ".join(
            f"input_{index} {data_type}" for index, data_type in enumerate(input_types)
        ),
    )
    return df.select(function(*map(F.col, df.columns))).toArrow().column(0).to_pylist()
