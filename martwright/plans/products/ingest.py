"""Load landed API responses into the raw product table, and log every run."""

import logging
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.products.responses import get_selected_responses, summarize_runs
from martwright.plans.steps import Outcome
from martwright.sources.payloads import (
    PRODUCT_COLUMNS,
    flatten_rating,
    explode_products,
)
from martwright.sources.raw import create_empty_raw_table, read_raw
from martwright.sources.tables import KeyedTable, Table
from martwright.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Metadata labels for raw rows and run log entries. They do not depend on which source responded.
LOADER_LABEL = "product_feed"
LOG_SOURCE_NAME = "public_product_api"
LOG_TARGET_TABLE = "products"

_SOURCES_FAILED_MESSAGE = "No source gave a usable answer; the last one ended in "
_LOAD_FAILED_MESSAGE = "The fetched products could not be loaded.\n"


class NothingLoadedError(RuntimeError):
    """Raised when no ingestion run has a usable response."""


def build_raw_product_rows(
    responses: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Flatten valid responses into product rows, using ``received_at`` as the ingestion timestamp."""
    products = flatten_rating(
        explode_products(
            responses, *passthrough_cols, "received_at", keep_empty=keep_empty
        )
    )
    return products.select(
        *passthrough_cols,
        "element_no",
        *PRODUCT_COLUMNS,
        "rating_rate",
        "rating_count",
        F.col("received_at").alias("_ingested_at"),
        F.lit(LOADER_LABEL).alias("_source"),
    )


def load_products(run_summaries: DataFrame, table: Table) -> Outcome:
    """Overwrite the raw table with products from the selected responses. Skip the write if none were selected."""
    if get_selected_responses(run_summaries).isEmpty():
        return Outcome.of(["no run has a usable response"], row_count=0)
    table.replace(
        build_raw_product_rows(get_selected_responses(run_summaries)).drop("element_no")
    )
    return Outcome("pass", row_count=table.read().count())


def load_and_log(run_summaries: DataFrame, table: Table, run_log: Table) -> Outcome:
    """Load the products and append a row to the log for each run.

    If the load raises, the runs are logged as failed with their fetched row counts and the exception is
    re-raised, even if the log write also fails. A later success is appended to an unkeyed log. In a log keyed
    by run it is upserted over the failure, so only the final outcome is retained.
    """
    try:
        outcome = load_products(run_summaries, table)
    except Exception:
        try:
            _append_new_log_rows(
                run_log,
                _build_log_rows(
                    run_summaries,
                    load_error=_LOAD_FAILED_MESSAGE + traceback.format_exc(),
                ),
            )
        except Exception:
            log.exception("The failed load could not be logged")
        raise
    _append_new_log_rows(run_log, _build_log_rows(run_summaries))
    return outcome


def find_unlogged_runs(run_summaries: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return runs missing from the log, plus runs logged only as failed loads, which need to be retried."""
    load_failed = (
        F.col("error_message").startswith(_LOAD_FAILED_MESSAGE).eqNullSafe(True)
    )
    return run_summaries.join(
        log_df.where(~load_failed).select("run_id").distinct(), "run_id", "left_anti"
    )


def _build_log_rows(
    run_summaries: DataFrame, load_error: str | None = None
) -> DataFrame:
    source_error = F.concat(F.lit(_SOURCES_FAILED_MESSAGE), "last_verdict")
    error = F.when(F.isnull("response_id"), source_error).otherwise(load_error)
    return run_summaries.select(
        "run_id",
        F.lit(LOG_SOURCE_NAME).alias("source_name"),
        F.lit(LOG_TARGET_TABLE).alias("target_table"),
        F.zeroifnull("product_count").alias("rows_loaded"),
        "started_at",
        "completed_at",
        F.when(error.isNull(), "success").otherwise("failed").alias("status"),
        error.alias("error_message"),
    )


def _append_new_log_rows(run_log: Table, rows: DataFrame) -> None:
    """Write log rows, skipping runs already logged with the same status or as successful."""
    if run_log.exists():
        log_df = (
            run_log.read()
            .selectExpr("run_id as logged_run", "status as logged_status")
            .distinct()
        )
        rows = rows.join(
            log_df,
            F.expr("logged_run = run_id and logged_status in (status, 'success')"),
            "left_anti",
        )
    if isinstance(run_log, KeyedTable):
        run_log.upsert(rows)
    else:
        run_log.append(rows)


def product_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the raw product table with the products from each run's first usable response.

    If no run has one, the table is left unchanged and the failure is logged, or raised if ``strict`` is set.
    """
    responses = read_raw(spark, data_dir, "product_responses")
    table = Table(spark, f"{output or new_scratch_path(spark)}/raw_products")
    outcome = load_products(materialize(summarize_runs(responses)), table)
    if outcome.succeeded:
        log.info("Loaded %d rows into %s", outcome.row_count, table.folder.path)
    elif strict:
        raise NothingLoadedError(
            f"Nothing was loaded into {table.folder.path}: {outcome.problems[0]}"
        )
    else:
        log.error(
            "Nothing was loaded into %s: %s", table.folder.path, *outcome.problems
        )
    return (
        table.read()
        if table.exists()
        else create_empty_raw_table(spark, "raw_products")
    )


def product_ingest_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load runs missing from the run log, append a log row for each, and return the full log.

    The log in ``output`` is seeded from the input log, which is never modified.
    """
    output = output or new_scratch_path(spark)
    run_log = Table(spark, f"{output}/ingestion_run_log")
    if not run_log.exists():
        run_log.replace(read_raw(spark, data_dir, "ingestion_run_log"))
    responses = read_raw(spark, data_dir, "product_responses")
    pending_runs = materialize(
        find_unlogged_runs(summarize_runs(responses), run_log.read())
    )
    if not pending_runs.isEmpty():
        load_and_log(pending_runs, Table(spark, f"{output}/raw_products"), run_log)
    return run_log.read()
