"""Validate landed API responses and select one for each ingestion run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.latest import first_per_key
from martwright.operators.windows import Lag, Rank, with_windows
from martwright.sources.payloads import with_verdict
from martwright.sources.raw import read_raw

# Fallback order for a run's responses: primary source first, regardless of arrival time.
ATTEMPT_ORDER = ["source_rank", "response_id"]


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per ``response_id``. Rows with the same id are assumed to be identical."""
    return first_per_key(responses, ["response_id"], ["response_id"])


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return the validation result for each response. Bodies are parsed map-side and never shuffled."""
    validated = with_verdict(responses).select(
        "response_id", "run_id", "source_rank", "verdict", "product_count"
    )
    return validated.distinct()


def summarize_runs(responses: DataFrame) -> DataFrame:
    """Return one row per run with its start and end times, selected response (if any) and last attempt's verdict.

    Bodies are scanned once, and partial aggregation means each task shuffles only its top-priority valid body per run.
    """
    candidate = F.struct(
        *ATTEMPT_ORDER, "product_count", "payload_shape", "received_at", "body"
    )
    runs = (
        with_verdict(responses)
        .groupBy("run_id")
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("received_at").alias("completed_at"),
            F.min(F.when(F.col("verdict") == "ok", candidate)).alias("chosen"),
            F.max(F.struct(*ATTEMPT_ORDER, "verdict"))["verdict"].alias("last_verdict"),
        )
    )
    return runs.select(
        "run_id", "started_at", "completed_at", "chosen.*", "last_verdict"
    )


def get_selected_responses(run_summaries: DataFrame) -> DataFrame:
    """Return the responses selected by ``summarize_runs``, including their bodies."""
    return run_summaries.where("response_id is not null")


def explain_fallback(responses: DataFrame) -> DataFrame:
    """Return each run's selected response, the number of failed attempts before it, and the last of their errors."""
    validated = validate_responses(responses)
    attempts = with_windows(
        validated, ["run_id"], ATTEMPT_ORDER, attempt_no=Rank(), error=Lag("verdict")
    )
    attempt = F.struct(
        "attempt_no", "response_id", "source_rank", "product_count", "error"
    )
    runs = attempts.groupBy("run_id").agg(
        F.min(F.when(F.col("verdict") == "ok", attempt)).alias("chosen"),
        F.count("*").alias("attempts"),
        F.max_by("verdict", "attempt_no").alias("last_verdict"),
    )
    return runs.selectExpr(
        "run_id",
        "if(chosen is null, 'failed', 'success') as status",
        "chosen.response_id",
        "chosen.source_rank",
        "chosen.product_count",
        "if(chosen is null, attempts, chosen.attempt_no - 1) as failed_attempts",
        "if(chosen is null, last_verdict, chosen.error) as last_error",
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed response was received, is valid JSON and has its source's expected payload shape."""
    return validate_responses(read_raw(spark, data_dir, "product_responses"))


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's first valid response, or report the last error if all of its sources failed."""
    return explain_fallback(read_raw(spark, data_dir, "product_responses"))
