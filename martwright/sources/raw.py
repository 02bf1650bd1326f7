"""The raw input tables. Each is a Parquet file or directory named ``<table>.parquet`` in the data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import Folder


class DealField(NamedTuple):
    """Maps a string column of the raw deals to its staged name and target type."""

    raw: str
    staged: str
    target_type: str = "string"


# The columns that the CRM sync writes, in table order.
DEAL_FIELDS = (
    DealField("_airbyte_raw_id", "airbyte_raw_id"),
    DealField("_airbyte_extracted_at", "airbyte_extracted_at", "timestamp"),
    DealField("_airbyte_generation_id", "airbyte_generation_id", "bigint"),
    DealField("id", "deal_id"),
    DealField("createdat", "created_at", "timestamp"),
    DealField("updatedat", "updated_at", "timestamp"),
    DealField("archived", "is_archived", "boolean"),
    DealField("contacts", "contact_ids_json"),
    DealField("companies", "company_ids_json"),
    DealField("line_items", "line_items_json"),
    DealField("properties", "properties_json"),
    DealField("properties_hs_object_id", "hs_object_id"),
    DealField("properties_hs_primary_associated_company", "primary_company_id"),
    DealField("properties_createdate", "property_created_at", "timestamp"),
    DealField("properties_hs_createdate", "hs_created_at", "timestamp"),
    DealField("properties_hs_lastmodifieddate", "hs_last_modified_at", "timestamp"),
    DealField("properties_closedate", "close_at", "timestamp"),
    DealField("properties_dealname", "deal_name"),
    DealField("properties_dealtype", "deal_type"),
    DealField("properties_pipeline", "pipeline_id"),
    DealField("properties_dealstage", "deal_stage_id"),
    DealField("properties_deal_source", "deal_source"),
    DealField("properties_company_name", "company_name"),
    DealField("properties_company_code__sync_", "company_code"),
    DealField("properties_hubspot_owner_id", "hubspot_owner_id"),
    DealField("properties_hubspot_team_id", "hubspot_team_id"),
    DealField("properties_hs_all_owner_ids", "all_owner_ids"),
    DealField("properties_hs_all_team_ids", "all_team_ids"),
    DealField("properties_project_code", "project_code"),
    DealField("properties_project_name", "project_name"),
    DealField("properties_project_type", "project_type"),
    DealField("properties_spoc", "spoc"),
    DealField("properties_t_client", "t_client"),
    DealField("properties_amount", "amount", "decimal"),
    DealField(
        "properties_amount_in_home_currency", "amount_in_home_currency", "decimal"
    ),
    DealField("properties_hs_closed_amount", "closed_amount", "decimal"),
    DealField(
        "properties_hs_closed_amount_in_home_currency",
        "closed_amount_in_home_currency",
        "decimal",
    ),
    DealField("properties_hs_forecast_amount", "forecast_amount", "decimal"),
    DealField("properties_hs_projected_amount", "projected_amount", "decimal"),
    DealField("properties_hs_predicted_amount", "predicted_amount", "decimal"),
    DealField(
        "properties_hs_deal_stage_probability", "deal_stage_probability", "decimal"
    ),
    DealField("properties_hs_is_closed", "is_closed", "boolean"),
    DealField("properties_hs_is_closed_won", "is_closed_won", "boolean"),
    DealField("properties_hs_is_closed_lost", "is_closed_lost", "boolean"),
    DealField("properties_hs_is_stalled", "is_stalled", "boolean"),
    DealField("properties_days_to_close", "days_to_close", "bigint"),
    DealField("properties_hs_days_to_close_raw", "days_to_close_raw", "decimal"),
    DealField("properties_num_notes", "num_notes", "bigint"),
    DealField("properties_num_contacted_notes", "num_contacted_notes", "bigint"),
    DealField(
        "properties_num_associated_contacts", "num_associated_contacts", "bigint"
    ),
    DealField("properties_notes_last_updated", "notes_last_updated_at", "timestamp"),
    DealField(
        "properties_notes_last_contacted", "notes_last_contacted_at", "timestamp"
    ),
    DealField(
        "properties_notes_next_activity_date", "notes_next_activity_at", "timestamp"
    ),
    DealField("properties_hs_analytics_source", "analytics_source"),
    DealField("properties_hs_analytics_source_data_1", "analytics_source_data_1"),
    DealField("properties_hs_analytics_source_data_2", "analytics_source_data_2"),
    DealField("properties_hs_analytics_latest_source", "analytics_latest_source"),
    DealField(
        "properties_hs_analytics_latest_source_data_1", "analytics_latest_source_data_1"
    ),
    DealField(
        "properties_hs_analytics_latest_source_data_2", "analytics_latest_source_data_2"
    ),
)

SCHEMAS = {
    "raw_deals": ", ".join(f"{field.raw} string" for field in DEAL_FIELDS),
    "raw_products": """
        id bigint, title string, price double, description string, category string, image string,
        rating_rate double, rating_count double, _ingested_at timestamp_ltz, _source string""",
    "product_responses": """
        response_id bigint, run_id string, source_rank int, payload_shape string,
        requested_at timestamp_ltz, received_at timestamp_ltz, http_status int, body string""",
    "ingestion_run_log": """
        run_id string, source_name string, target_table string, rows_loaded bigint,
        started_at timestamp_ltz, completed_at timestamp_ltz, status string, error_message string""",
    "deal_stages": """
        deal_stage_id string, pipeline_id string, pipeline_label string, stage_label string,
        display_order int, is_closing boolean""",
}


def raw_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table}.parquet"


def list_raw_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the raw tables present in a data directory."""
    return [
        table for table in SCHEMAS if Folder(spark, data_dir).has(f"{table}.parquet")
    ]


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(raw_path(data_dir, table))


def create_empty_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with a raw table's schema. ``limit(0)`` lets Spark optimize it away."""
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)
