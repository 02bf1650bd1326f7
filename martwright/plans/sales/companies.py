"""Per-company sales totals and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.decimals import ratio, sum_if
from martwright.operators.windows import (
    Rank,
    RunningDecimalSum,
    PartitionSum,
    with_windows,
)
from martwright.plans.deals.enrichment import (
    OPEN,
    WON,
    create_enriched_deals_view,
    resolve_company_id,
)


def aggregate_company_totals(deals_df: DataFrame) -> DataFrame:
    """Aggregate deal counts, won and open value and key dates per company, excluding deals without a company."""
    is_won = F.col("deal_status") == WON
    amount = F.col("effective_amount")
    company_deals_df = deals_df.withColumn("company_id", resolve_company_id()).where(
        "company_id is not null"
    )
    return company_deals_df.groupBy("company_id").agg(
        F.count("*").alias("deal_count"),
        F.count_if(is_won).alias("won_deals"),
        sum_if(is_won, amount).alias("won_value"),
        sum_if(F.col("open_closed_status") == OPEN, amount).alias("open_value"),
        F.min("created_date").alias("first_created_date"),
        F.max(F.when(is_won, F.col("close_date"))).alias("last_won_date"),
    )


def rank_companies(companies_df: DataFrame) -> DataFrame:
    """Rank companies by won value and add the cumulative share of total won value."""
    ranked_df = with_windows(
        companies_df,
        keys=[],
        order=[F.desc("won_value"), "company_id"],
        value_rank=Rank(),
        won_so_far=RunningDecimalSum("won_value"),
        won_by_all=PartitionSum("won_value"),
    )
    cumulative_share = ratio("won_so_far", "won_by_all").alias("cumulative_won_share")
    return ranked_df.select(*companies_df.columns, "value_rank", cumulative_share)


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's deals, won and open value, revenue rank and cumulative revenue share."""
    return rank_companies(
        aggregate_company_totals(create_enriched_deals_view(spark, data_dir))
    )
