"""Product ELT job: ingest, check freshness, stage, build the catalog mart and reconcile it."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.operators.data_tests import DataTest, run_tests
from martwright.operators.reconcile import collect_differences
from martwright.operators.stacking import literal_rows
from martwright.plans.monitoring.freshness import run_freshness_check
from martwright.plans.products.catalog import (
    CATALOG_TESTS,
    build_catalog,
    reconcile_catalog,
)
from martwright.plans.products.ingest import load_and_log
from martwright.plans.products.responses import summarize_runs
from martwright.plans.products.staging import STAGED_PRODUCT_TESTS, stage_products
from martwright.plans.steps import Journal, Outcome, Step, format_run_name, run_steps
from martwright.sources.raw import create_empty_raw_table, read_raw
from martwright.sources.tables import KeyedTable, Table, publish
from martwright.workspace import materialize, new_scratch_path, run_concurrently


class ProductJob:
    """A single run of the product pipeline, from landed ``responses`` to tables under ``output``.

    A failed step is retried once; if it fails again, downstream steps are skipped. Restarting with the same
    ``run_at`` resumes after the last completed step, while a different ``run_at`` starts a new run. The run log
    stores one row per ingestion run with its final outcome, regardless of retries.
    """

    def __init__(
        self,
        responses: DataFrame,
        output: str,
        run_at: datetime,
        retry_delay: timedelta = timedelta(0),
    ):
        spark = responses.sparkSession
        self.run_at = run_at
        self.responses = responses
        self.journal = Journal(
            spark, f"{output}/_runs/products/{format_run_name(run_at)}", retry_delay
        )
        self.raw = Table(spark, f"{output}/raw_products")
        self.run_log = KeyedTable(spark, f"{output}/ingestion_run_log", ["run_id"])
        self.staged = Table(spark, f"{output}/stg_products")
        self.mart = Table(spark, f"{output}/catalog_mart")

    def run(self, until: str | None = None) -> dict[str, Outcome]:
        """Run the pending steps, stopping after the step named ``until`` if given."""
        steps = [
            Step("ingest", self._ingest),
            Step("freshness", self._check_freshness, needs=("ingest",)),
            Step("staging", self._stage, needs=("freshness",)),
            Step("mart", self._build_mart, needs=("staging",)),
            Step("reconcile", self._reconcile, needs=("mart",)),
        ]
        return run_steps(steps, self.journal, until)

    def _ingest(self) -> Outcome:
        return load_and_log(
            materialize(summarize_runs(self.responses)), self.raw, self.run_log
        )

    def _check_freshness(self) -> Outcome:
        return run_freshness_check("raw_products", self.raw.read(), self.run_at)

    def _stage(self) -> Outcome:
        self.staged.replace(stage_products(self.raw.read()))
        return _validate_model(
            self.staged.read(), STAGED_PRODUCT_TESTS, "product_price"
        )

    def _build_mart(self) -> Outcome:
        self.mart.replace(build_catalog(self.staged.read(), self.run_at))
        return _validate_model(self.mart.read(), CATALOG_TESTS, "total_catalog_value")

    def _reconcile(self) -> Outcome:
        mart = self.mart.read()
        differences = collect_differences(reconcile_catalog(self.staged.read(), mart))
        return Outcome.of(
            differences,
            *mart.agg(F.sum("product_count"), F.sum("total_catalog_value")).first(),
        )


def _validate_model(
    df: DataFrame, tests: Sequence[DataTest], value_column: str
) -> Outcome:
    """Run a written model's data tests and return the outcome with the sum of ``value_column``."""
    test_results, (total_value,) = run_concurrently(
        df.sparkSession, lambda: run_tests(df, tests), df.agg(F.sum(value_column)).first
    )
    return Outcome.of_tests(test_results, total_value)


def product_elt_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the product job, then publish and return the status and metrics of each of its five steps."""
    output = output or new_scratch_path(spark)
    outcomes = ProductJob(
        read_raw(spark, data_dir, "product_responses"), output, run_at
    ).run()
    report = [
        (step_no, step, outcome.status, outcome.row_count, outcome.total_value)
        for step_no, (step, outcome) in enumerate(outcomes.items(), start=1)
    ]
    schema = "step_no int, step string, status string, row_count bigint, total_value decimal(38,9)"
    return publish(literal_rows(spark, report, schema), f"{output}/product_job_report")


def product_elt_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
    stop_after: str = "ingest",
) -> DataFrame:
    """Run the product job through ``stop_after``, resume it, and return the published mart.

    ``logged_runs`` is the row count of the run log. The result is empty if no mart was published.
    """
    output = output or new_scratch_path(spark)
    responses = read_raw(spark, data_dir, "product_responses")
    ProductJob(responses, output, run_at).run(until=stop_after)
    job = ProductJob(responses, output, run_at)
    job.run()
    if job.mart.exists():
        mart = job.mart.read()
    else:
        mart = build_catalog(
            stage_products(create_empty_raw_table(spark, "raw_products")), run_at
        )
    return mart.withColumn(
        "logged_runs", F.lit(job.run_log.read().count()).cast("bigint")
    )
