"""The two sales marts: a detailed mart grouped by ten dimensions, and a monthly mart grouped by creation month."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.operators.data_tests import not_null, unique
from martwright.operators.reconcile import collect_differences, reconcile
from martwright.plans.deals.enrichment import STATUS_TESTS, create_enriched_deals_view
from martwright.plans.deals.measures import aggregate_deal_totals, with_averages
from martwright.sources.tables import Table, publish
from martwright.workspace import new_scratch_path

SALES_DIMENSIONS = """
    created_month close_month pipeline_id deal_stage_id deal_status open_closed_status
    deal_source analytics_source analytics_latest_source project_type
""".split()

_SALES_MEASURES = """
    deal_count open_deal_count closed_deal_count won_deal_count lost_deal_count closed_other_deal_count
    deals_with_amount_count deals_with_company_count deals_with_company_association_count
    deals_with_close_date_count total_effective_amount total_weighted_pipeline_amount average_deal_amount
    open_pipeline_amount weighted_open_pipeline_amount won_amount lost_amount
    average_deal_age_days average_created_to_close_days average_days_since_last_contact
    closed_won_rate closed_lost_rate
""".split()

# Maps each monthly mart column to its source measure.
_MONTHLY_MEASURES = {
    "deals_created": "deal_count",
    "open_deals": "open_deal_count",
    "closed_deals": "closed_deal_count",
    "won_deals": "won_deal_count",
    "lost_deals": "lost_deal_count",
    "closed_other_deals": "closed_other_deal_count",
    "total_pipeline_value": "total_effective_amount",
    "weighted_pipeline_value": "total_weighted_pipeline_amount",
    "average_deal_value": "average_deal_amount",
    "average_deal_age_days": "average_deal_age_days",
    "average_days_since_last_contact": "average_days_since_last_contact",
    "win_rate": "closed_won_rate",
    "loss_rate": "closed_lost_rate",
}

SALES_MART_TESTS = [
    *not_null("pipeline_id", "deal_stage_id", "deal_status", "deal_count"),
    *STATUS_TESTS,
]
MONTHLY_MART_TESTS = [
    *not_null("created_month", "deals_created"),
    *unique("created_month"),
]

_MONTH_WRITERS = 8
_RECONCILED_METRICS = ("total_deals", "total_pipeline_value", "weighted_pipeline_value")


def build_sales_mart(deals_df: DataFrame, run_at: datetime) -> DataFrame:
    """Aggregate deals to one row per distinct combination of ``SALES_DIMENSIONS``, including nulls."""
    measures_df = with_averages(aggregate_deal_totals(deals_df, *SALES_DIMENSIONS))
    return measures_df.selectExpr(*SALES_DIMENSIONS, *_SALES_MEASURES).withColumn(
        "mart_updated_at", F.lit(run_at)
    )


def compute_monthly_metrics(totals_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the monthly mart columns from deal totals per ``created_month``, followed by ``extra_columns``."""
    measure_exprs = (
        f"{measure} as {column}" for column, measure in _MONTHLY_MEASURES.items()
    )
    return with_averages(totals_df).selectExpr(
        "created_month", *measure_exprs, *extra_columns
    )


def build_monthly_mart(deals_df: DataFrame, run_at: datetime) -> DataFrame:
    """Aggregate deals to one row per creation month. Deals without a creation time are grouped under null."""
    return compute_monthly_metrics(
        aggregate_deal_totals(deals_df, "created_month")
    ).withColumn("mart_updated_at", F.lit(run_at))


class MonthlyMartTable(Table):
    """The monthly mart table under an output directory, partitioned by creation month."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/monthly_mart", partition_by="created_month")

    def _write(self, df: DataFrame, name: str) -> list[str]:
        # Repartition to write in parallel. With so few rows, Spark would write all files sequentially in one task.
        return super()._write(df.repartition(_MONTH_WRITERS, "created_month"), name)


def reconcile_monthly_marts(
    deals_df: DataFrame, marts: Mapping[str, DataFrame], empty_is_zero: bool = False
) -> DataFrame:
    """Reconcile each monthly mart's deal count, total value and weighted value against the enriched deals."""

    def summarize(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.selectExpr(*agg_exprs).toDF(*_RECONCILED_METRICS)

    layers = {
        "intermediate": summarize(
            deals_df,
            "count(*)",
            "sum(effective_amount)",
            "sum(weighted_pipeline_amount)",
        )
    }
    for name, mart_df in marts.items():
        layers[name] = summarize(
            mart_df,
            "sum(deals_created)",
            "sum(total_pipeline_value)",
            "sum(weighted_pipeline_value)",
        )
    return reconcile(layers, null_as_zero=_RECONCILED_METRICS if empty_is_zero else ())


def find_monthly_mismatches(deals_df: DataFrame, mart_df: DataFrame) -> list[str]:
    """Return the metric mismatches between a monthly mart and its deals. Two empty inputs count as a match."""
    return collect_differences(
        reconcile_monthly_marts(deals_df, {"monthly_mart": mart_df}, empty_is_zero=True)
    )


def sales_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild and overwrite the detailed sales mart, and return its rows."""
    mart_df = build_sales_mart(
        create_enriched_deals_view(spark, data_dir, run_at), run_at
    )
    return publish(mart_df, f"{output or new_scratch_path(spark)}/sales_mart")


def monthly_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild the monthly sales mart, overwriting all existing partitions, and return its rows."""
    table = MonthlyMartTable(spark, output or new_scratch_path(spark))
    table.replace(
        build_monthly_mart(create_enriched_deals_view(spark, data_dir, run_at), run_at)
    )
    return table.read()
