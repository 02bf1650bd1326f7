"""Load landed products with an inferred schema, so that schema drift requires no code changes.

Inference scans all values without sampling. Each field gets the type that matches the most values, with ties going
to the narrowest, or string if none reaches ``MIN_TYPE_MATCH_RATIO``. Existing columns are never dropped or narrowed.
Values that do not fit the schema are stored as JSON in ``_rescued``, so no source data is lost.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.casts import safe_cast
from martwright.functions.json import object_entries, value_kind, value_text
from martwright.plans.products.ingest import LOADER_LABEL
from martwright.plans.products.responses import (
    get_selected_responses,
    deduplicate_responses,
    summarize_runs,
)
from martwright.sources.payloads import extract_product_json, with_verdict
from martwright.sources.raw import read_raw
from martwright.sources.tables import Table
from martwright.workspace import materialize, new_scratch_path

# Ordered from narrowest to widest.
CANDIDATE_TYPES = ("boolean", "bigint", "double", "timestamp", "string")
MIN_TYPE_MATCH_RATIO = 0.95
# Wider tables are unusable. Exceeding this limit suggests a source uses ids as JSON keys, so the load is rejected.
MAX_COLUMNS = 10_000
# Maps field names in the 'object' payload shape to raw table column names.
OBJECT_SHAPE_FIELD_MAPPING = {
    "thumbnail": "image",
    "rating": "rating_rate",
    "stock": "rating_count",
}
_COLUMN_NAME_PATTERN = r"\A[A-Za-z]\w{0,127}\z"


def extract_payload_fields(responses: DataFrame, *keep: str) -> DataFrame:
    """Explode valid responses into one row per product, with a ``fields`` array of raw ``name`` and ``text`` pairs.

    Nested objects are flattened one level into fields such as ``rating_rate``. A null or an empty
    object produces a field with null ``text``.
    """

    def build_field(name: Column, text: Column) -> Column:
        return F.struct(name.alias("name"), text.alias("text"))

    def flatten_entry(entry: Column) -> Column:
        key = value_text(entry["key"])
        value = F.when(entry["value"] != "{}", entry["value"])
        nested_fields = F.transform(
            object_entries(value_text(value)),
            lambda member: build_field(
                F.concat_ws("_", key, value_text(member["key"])),
                value_text(member["value"]),
            ),
        )
        return F.when(value_kind(value) == "object", nested_fields).otherwise(
            F.array(build_field(key, value_text(value)))
        )

    fields = F.flatten(F.transform(object_entries(F.col("product")), flatten_entry))
    return responses.withColumn("product", F.explode(extract_product_json())).select(
        fields.alias("fields"), *keep
    )


def extract_product_fields(responses: DataFrame) -> DataFrame:
    """Return the non-null fields from ``extract_payload_fields``, renamed to match the raw table."""
    rename_map = F.create_map(
        *(F.lit(name) for pair in OBJECT_SHAPE_FIELD_MAPPING.items() for name in pair)
    )

    def rename_field(field: Column) -> Column:
        new_name = F.when(F.col("payload_shape") == "object", rename_map[field["name"]])
        return field.withField("name", F.coalesce(new_name, field["name"]))

    fields = F.transform(
        F.filter("fields", lambda field: field["text"].isNotNull()), rename_field
    )
    payload_fields = extract_payload_fields(responses, "payload_shape", "received_at")
    return payload_fields.select(
        fields.alias("fields"), F.col("received_at").alias("_ingested_at")
    )


def _cast_for_inference(text: Column, target_type: str) -> Column:
    """Apply ``safe_cast``, treating digit strings with a leading zero as non-numeric codes."""
    is_zero_padded_code = text.rlike(r"\A0\d") & F.lit(
        target_type in ("bigint", "double")
    )
    return safe_cast(F.when(~is_zero_padded_code, text), target_type)


def detect_types(products: DataFrame, *group_by: str) -> DataFrame:
    """Infer each field's type and count its values, type mismatches and nulls, per ``group_by`` group."""
    counts = (
        products.select(*group_by, F.inline("fields"))
        .groupBy(*group_by, F.col("name").alias("field_name"))
        .agg(
            F.count("text").alias("value_count"),
            F.count_if(F.isnull("text")).alias("null_count"),
            *(
                F.count(_cast_for_inference(F.col("text"), dtype)).alias(f"fit_{dtype}")
                for dtype in CANDIDATE_TYPES
            ),
        )
    )
    max_match_count = F.greatest(
        *(f"fit_{dtype}" for dtype in CANDIDATE_TYPES if dtype != "string")
    )

    def evaluate_type(dtype: str) -> Column:
        value_count = F.col("value_count")
        match_count = F.col(f"fit_{dtype}")
        result = F.struct(
            F.lit(dtype).alias("detected_type"),
            (value_count - match_count).alias("misfit_count"),
        )
        return F.when(
            match_count
            >= F.greatest(
                value_count * MIN_TYPE_MATCH_RATIO, max_match_count, F.lit(1)
            ),
            result,
        )

    inferred = counts.withColumn(
        "choice", F.coalesce(*map(evaluate_type, CANDIDATE_TYPES))
    )
    mismatch_count = F.zeroifnull("choice.misfit_count").alias("misfit_count")
    return inferred.select(
        *group_by,
        "field_name",
        "choice.detected_type",
        "value_count",
        mismatch_count,
        "null_count",
    )


def _widen_type(dtype: str, other: str) -> str:
    if dtype == other:
        return dtype
    return "double" if {dtype, other} == {"bigint", "double"} else "string"


def evolve_columns(
    existing_schema: Mapping[str, str], inferred_schema: Mapping[str, str]
) -> dict[str, str]:
    """Merge the inferred schema into the existing one, widening conflicting types and appending new columns.

    Column names are case-insensitive, so only the first of several fields differing only in case becomes a column.
    """
    columns = dict(existing_schema)
    seen_names = set(map(str.lower, existing_schema))
    for name, inferred_type in inferred_schema.items():
        if name in columns:
            columns[name] = _widen_type(columns[name], inferred_type)
        elif name.lower() not in seen_names:
            columns[name] = inferred_type
            seen_names.add(name.lower())
    if max(len(columns), len(inferred_schema)) > MAX_COLUMNS:
        raise ValueError(
            f"The products have more than {MAX_COLUMNS} fields; does a source use ids as keys?"
        )
    return columns


def apply_schema(products: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast ``extract_product_fields`` output to ``columns``, storing unmapped or uncastable fields in ``_rescued``."""
    names = list(columns)
    field_indices = F.array(
        *((F.array_position("names", name) - 1).cast("int") for name in names)
    )
    index_by_name = {name: F.col("places")[i] for i, name in enumerate(names)}
    values = (
        _cast_for_inference(
            F.get("fields", index_by_name[name])["text"], columns[name]
        ).alias(name)
        for name in names
    )
    matched_indices = (
        F.when(F.isnotnull(f"typed.{name}"), index_by_name[name]).otherwise(-1)
        for name in names
    )
    rescued_fields = F.filter(
        "fields", lambda _, index: ~F.array_contains("taken", index)
    )
    return (
        products.withColumn("names", F.col("fields.name"))
        .withColumn("places", field_indices)
        .withColumn(
            "typed",
            F.struct(*values, "_ingested_at", F.lit(LOADER_LABEL).alias("_source")),
        )
        .withColumn("taken", F.array_remove(F.array(F.lit(-1), *matched_indices), -1))
        .select(
            "typed.*",
            F.when(F.size("taken") < F.size("fields"), F.to_json(rescued_fields)).alias(
                "_rescued"
            ),
        )
    )


def load_with_detected_schema(responses: DataFrame, table: Table) -> None:
    """Overwrite the table with the products from valid responses, evolving its schema as needed."""
    products = materialize(extract_product_fields(responses))
    fields_by_frequency = (
        detect_types(products)
        .where(F.col("field_name").rlike(_COLUMN_NAME_PATTERN))
        .orderBy(F.desc("value_count"), "field_name")
        .limit(MAX_COLUMNS + 1)
    )
    inferred_schema = {
        field.field_name: field.detected_type for field in fields_by_frequency.collect()
    }
    existing_schema = (
        {name: dtype for name, dtype in table.read().dtypes if not name.startswith("_")}
        if table.exists()
        else {}
    )
    table.replace(
        apply_schema(products, evolve_columns(existing_schema, inferred_schema))
    )


def raw_schema_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each run's products with an inferred schema and return the written rows.

    If no run has a valid response, an existing table is left unchanged.
    """
    selected = materialize(
        get_selected_responses(
            summarize_runs(read_raw(spark, data_dir, "product_responses"))
        )
    )
    table = Table(spark, f"{output or new_scratch_path(spark)}/raw_products_detected")
    if not (table.exists() and selected.isEmpty()):
        load_with_detected_schema(selected, table)
    return table.read()


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each product source's payload fields, reporting inferred types and type mismatch counts.

    Each valid response is counted once, whether or not it was selected. All-null fields have no inferred type.
    """
    valid_responses = with_verdict(
        read_raw(spark, data_dir, "product_responses")
    ).where("verdict = 'ok'")
    source_keys = ["source_rank", "payload_shape"]
    return detect_types(
        extract_payload_fields(deduplicate_responses(valid_responses), *source_keys),
        *source_keys,
    )
