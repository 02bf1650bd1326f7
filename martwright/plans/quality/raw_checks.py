"""Data quality checks on the raw tables, before staging deduplicates rows and nulls out unparseable values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.casts import safe_cast
from martwright.functions.decimals import sum_if
from martwright.functions.json import object_entries, value_kind, value_text
from martwright.operators.data_tests import (
    DataTest,
    accepted_values,
    failing_values,
    unique,
)
from martwright.operators.stacking import pad_keys, union_with_label
from martwright.plans.deals.staging import from_raw
from martwright.sources.raw import DEAL_FIELDS, read_raw

# Raw deal string columns, grouped by the type they are cast to.
_TYPED_COLUMNS = {
    target_type: [
        field.raw for field in DEAL_FIELDS if field.target_type == target_type
    ]
    for target_type in ("timestamp", "decimal", "bigint", "boolean")
}

RAW_KEY_TESTS = {
    "raw_deals": unique("id", "_airbyte_raw_id"),
    "raw_products": unique("id"),
    "ingestion_run_log": unique("run_id"),
}
RAW_VALUE_TESTS = {
    "raw_deals": accepted_values(["true", "false"], *_TYPED_COLUMNS["boolean"]),
    "ingestion_run_log": accepted_values(["success", "failed"], "status"),
}


def audit_casts(raw_df: DataFrame) -> DataFrame:
    """Count nulls, successful casts and failed casts per typed deal column, with the most frequent invalid value.

    Each column is read once. Its null and valid values share one grouping key, so only the
    distinct invalid values are shuffled.
    """
    raw_value = F.col("text")
    invalid_value = F.col("unreadable_text")

    def count_cast_results(target_type: str) -> DataFrame:
        columns = _TYPED_COLUMNS[target_type]
        counts_df = (
            raw_df.unpivot([], columns, "column_name", "text")
            .groupBy(
                "column_name",
                F.when(safe_cast(raw_value, target_type).isNull(), raw_value).alias(
                    "unreadable_text"
                ),
            )
            .agg(F.count("*").alias("rows"), F.count(raw_value).alias("filled"))
        )
        return pad_keys(counts_df, "column_name", F.lit(columns))

    results_df = union_with_label(
        "target_type",
        {
            target_type: count_cast_results(target_type)
            for target_type in _TYPED_COLUMNS
        },
    )
    frequency_order = F.when(
        invalid_value.isNotNull(), F.struct(-F.col("rows"), invalid_value)
    )
    return results_df.groupBy("column_name", "target_type").agg(
        F.zeroifnull(F.sum(F.col("rows") - F.col("filled"))).alias("null_rows"),
        sum_if(invalid_value.isNull(), F.col("filled")).alias("readable_rows"),
        sum_if(invalid_value.isNotNull(), F.col("filled")).alias("unreadable_rows"),
        F.min_by(invalid_value, frequency_order).alias("commonest_unreadable"),
    )


def profile_properties(raw_df: DataFrame) -> DataFrame:
    """Report counts and first and last seen times per top-level key and value type in the properties JSON."""
    key_types = F.transform(
        object_entries(F.col("properties")),
        lambda entry: F.struct(
            value_text(entry["key"]).alias("property_key"),
            value_kind(entry["value"]).alias("value_kind"),
        ),
    )
    # Reduce the JSON to keys and value types before deduplicating, so that large values are never shuffled.
    deduplicated_df = raw_df.select(
        "_airbyte_raw_id",
        "id",
        from_raw("airbyte_extracted_at").alias("seen_at"),
        key_types.alias("outline"),
    ).distinct()
    return (
        deduplicated_df.select("id", "seen_at", F.inline_outer("outline"))
        .where("property_key is not null")
        .groupBy("property_key", "value_kind")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("id").alias("deals"),
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )


def _find_failing_raw_values(
    spark: SparkSession, data_dir: str, tests_by_table: dict[str, list[DataTest]]
) -> DataFrame:
    failures = {
        table: failing_values(read_raw(spark, data_dir, table), tests)
        for table, tests in tests_by_table.items()
    }
    return union_with_label("table_name", failures)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate values in the key columns of the raw tables."""
    return _find_failing_raw_values(spark, data_dir, RAW_KEY_TESTS).withColumnRenamed(
        "value", "repeated_value"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw boolean flags and run statuses that do not exactly match an accepted value."""
    return _find_failing_raw_values(spark, data_dir, RAW_VALUE_TESTS).withColumnRenamed(
        "value", "rejected_value"
    )


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw deal values in each column fail the safe cast and become null."""
    return audit_casts(read_raw(spark, data_dir, "raw_deals"))


def properties_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the deals' properties JSON to detect schema drift: added keys, removed keys and type changes."""
    return profile_properties(read_raw(spark, data_dir, "raw_deals"))
