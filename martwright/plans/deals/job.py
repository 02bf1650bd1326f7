"""The deal job: check freshness, stage and enrich, build both marts, take the snapshot and reconcile."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.defaults import RUN_AT
from martwright.functions.dates import to_utc_date
from martwright.functions.decimals import DECIMAL
from martwright.operators.data_tests import (
    filter_complete_rows,
    filter_incomplete_rows,
    not_null,
    run_tests,
)
from martwright.operators.stacking import union_with_label
from martwright.plans.deals.enrichment import ENRICHED_DEAL_TESTS, enrich_deals
from martwright.plans.deals.incremental import refresh_recent_months
from martwright.plans.deals.marts import (
    MONTHLY_MART_TESTS,
    SALES_MART_TESTS,
    MonthlyMartTable,
    build_monthly_mart,
    build_sales_mart,
    find_monthly_mismatches,
)
from martwright.plans.deals.snapshot import (
    SNAPSHOT_TESTS,
    open_snapshot,
    build_snapshot_source,
)
from martwright.plans.deals.staging import JSON_COLUMNS, STAGED_DEAL_TESTS, stage_deals
from martwright.plans.monitoring.freshness import run_freshness_check
from martwright.plans.steps import Journal, Outcome, Step, format_run_name, run_steps
from martwright.sources.raw import read_raw
from martwright.sources.tables import Table
from martwright.workspace import new_scratch_path, run_concurrently

# Deals with nulls in these columns are quarantined, as they would fail a staging or monthly mart test and block the run.
_INPUT_TESTS = [*STAGED_DEAL_TESTS, *not_null("created_month")]
_DEAL_TESTS = list(dict.fromkeys([*STAGED_DEAL_TESTS, *ENRICHED_DEAL_TESTS]))


class DealJob:
    """A single run of the deal pipeline, from raw deals to the tables under ``output``.

    A failed step is retried once; if it fails again, its downstream steps do not run. Restarting the job with
    the same ``run_at`` resumes after the completed steps; a different ``run_at`` starts a new run, which adds to
    the snapshot. With ``incremental``, only the most recent months of the monthly mart are refreshed.
    Older months may then be stale, so reconciliation mismatches are reported as warnings.

    ``raw_df`` can be either the full raw table or the current deals maintained by a merge load or a stream.
    In the latter case, the cost of a run scales with the number of deals rather than the size of their history.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        output: str,
        run_at: datetime,
        retry_delay: timedelta = timedelta(0),
        incremental: bool = False,
    ):
        spark = raw_df.sparkSession
        self.run_at = run_at
        self.incremental = incremental
        self.raw = raw_df
        self.journal = Journal(
            spark, f"{output}/_runs/deals/{format_run_name(run_at)}", retry_delay
        )
        self.staged = Table(spark, f"{output}/staged_deals")
        self.quarantine = Table(spark, f"{output}/deal_quarantine")
        self.monthly_mart = MonthlyMartTable(spark, output)
        self.sales_mart = Table(spark, f"{output}/sales_mart")
        self.snapshot = open_snapshot(spark, output)

    def run(self, until: str | None = None) -> dict[str, Outcome]:
        """Run the pending steps, stopping after the step named ``until`` if given."""
        steps = [
            Step("freshness", self._check_freshness),
            Step("staging", self._stage, needs=("freshness",)),
            Step("monthly_mart", self._build_monthly_mart, needs=("staging",)),
            Step("sales_mart", self._build_sales_mart, needs=("staging",)),
            Step("snapshot", self._take_snapshot, needs=("staging",)),
            Step("reconcile", self._reconcile, needs=("monthly_mart",)),
        ]
        return run_steps(steps, self.journal, until)

    def written_totals(self) -> DataFrame:
        """Return the row count, deal count and value totals for each output table of a completed run."""

        def summarize(
            df: DataFrame,
            count_expr: str,
            value_col: str | None = None,
            weighted_col: str | None = None,
        ) -> DataFrame:
            sums = (
                f"coalesce(sum({name}), 0)" if name else f"cast(null as {DECIMAL})"
                for name in (value_col, weighted_col)
            )
            totals_df = df.selectExpr("count(*)", f"coalesce({count_expr}, 0)", *sums)
            return totals_df.toDF(
                "row_count", "deal_count", "total_value", "weighted_value"
            )

        totals_by_table = {
            "quarantine": summarize(
                self.quarantine.read(),
                "count(*)",
                "effective_amount",
                "weighted_pipeline_amount",
            ),
            "monthly_mart": summarize(
                self.monthly_mart.read(),
                "sum(deals_created)",
                "total_pipeline_value",
                "weighted_pipeline_value",
            ),
            "sales_mart": summarize(
                self.sales_mart.read(),
                "sum(deal_count)",
                "total_effective_amount",
                "total_weighted_pipeline_amount",
            ),
            "snapshot": summarize(self.snapshot.read(), "count(distinct deal_id)"),
        }
        return union_with_label("table_name", totals_by_table)

    def _admitted(self) -> DataFrame:
        return filter_complete_rows(self._enriched(), _INPUT_TESTS)

    def _enriched(self) -> DataFrame:
        return enrich_deals(self.staged.read(), to_utc_date(self.run_at))

    def _check_freshness(self) -> Outcome:
        return run_freshness_check("raw_deals", self.raw, self.run_at)

    def _stage(self) -> Outcome:
        """Write the staged deals without their JSON columns, so the raw table is shuffled only once per run."""
        self.staged.replace(stage_deals(self.raw).drop(*JSON_COLUMNS))
        deals_df = self._enriched()
        test_results, _ = run_concurrently(
            deals_df.sparkSession,
            lambda: run_tests(
                filter_complete_rows(deals_df, _INPUT_TESTS), _DEAL_TESTS
            ),
            lambda: self.quarantine.replace(
                filter_incomplete_rows(deals_df, _INPUT_TESTS)
            ),
        )
        return Outcome.of_tests(test_results)

    def _build_monthly_mart(self) -> Outcome:
        monthly_df = build_monthly_mart(self._admitted(), self.run_at)
        if self.incremental:
            refresh_recent_months(self.monthly_mart, monthly_df)
        else:
            self.monthly_mart.replace(monthly_df)
        return Outcome.of_tests(run_tests(self.monthly_mart.read(), MONTHLY_MART_TESTS))

    def _build_sales_mart(self) -> Outcome:
        self.sales_mart.replace(build_sales_mart(self._admitted(), self.run_at))
        return Outcome.of_tests(run_tests(self.sales_mart.read(), SALES_MART_TESTS))

    def _take_snapshot(self) -> Outcome:
        self.snapshot.take(
            build_snapshot_source(self.staged.read(), self.run_at), self.run_at
        )
        return Outcome.of_tests(run_tests(self.snapshot.read(), SNAPSHOT_TESTS))

    def _reconcile(self) -> Outcome:
        mismatches = find_monthly_mismatches(self._admitted(), self.monthly_mart.read())
        if mismatches and self.incremental:
            return Outcome("warn", problems=tuple(mismatches))
        return Outcome.of(mismatches)


def deal_elt_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the deal job and return totals for the quarantine table, both marts and the snapshot."""
    job = DealJob(
        read_raw(spark, data_dir, "raw_deals"),
        output or new_scratch_path(spark),
        run_at,
    )
    failures = {
        step: outcome.problems
        for step, outcome in job.run().items()
        if outcome.status == "fail"
    }
    if failures:
        raise RuntimeError(f"The deal job failed: {failures}")
    return job.written_totals()
