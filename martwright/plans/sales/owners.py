"""Deal owner reports: rankings within each team, assignments and deals that need attention."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import RUN_AT
from martwright.functions.dates import to_utc_date
from martwright.functions.decimals import ratio
from martwright.operators.windows import Rank, PartitionSum, with_windows
from martwright.plans.deals.enrichment import OPEN, create_enriched_deals_view
from martwright.plans.deals.measures import aggregate_deal_totals, with_averages
from martwright.plans.deals.staging import create_staged_deals_view

# Maps each assignee kind to its primary id column and its semicolon-delimited id list column.
ASSIGNEE_COLUMNS = {
    "owner": ("hubspot_owner_id", "all_owner_ids"),
    "team": ("hubspot_team_id", "all_team_ids"),
}


def rank_owners(deals_df: DataFrame) -> DataFrame:
    """Compute each owner's metrics, with rank and share of won value within the team. Co-owners get no credit."""
    owners_df = with_averages(
        aggregate_deal_totals(deals_df, "hubspot_team_id", "hubspot_owner_id")
    ).selectExpr(
        "hubspot_team_id",
        "hubspot_owner_id",
        "deal_count",
        "closed_deal_count as closed_deals",
        "won_deal_count as won_deals",
        "closed_won_rate as win_rate",
        "won_amount as won_value",
        "weighted_open_pipeline_amount as weighted_open_value",
    )
    order_by = [F.desc("won_value")]
    return with_windows(
        owners_df,
        ["hubspot_team_id"],
        order_by,
        rank=Rank(),
        team_value=PartitionSum("won_value"),
    ).select(
        *owners_df.columns,
        F.col("rank").cast("int").alias("team_rank"),
        ratio("won_value", "team_value").alias("team_share"),
    )


def build_work_lists(
    deals_df: DataFrame, as_of_date: date, contact_limit_days: int
) -> DataFrame:
    """Return unarchived open deals that are overdue, stalled or not recently contacted, ranked by value per owner."""
    flags = {
        "overdue": F.col("close_date") < as_of_date,
        "out_of_contact": F.coalesce("days_since_last_contact", "deal_age_days")
        > contact_limit_days,
        "stalled": F.col("is_stalled"),
    }
    detail_columns = [
        "effective_amount",
        "deal_age_days",
        "days_since_last_contact",
        *flags,
    ]
    neglected_df = (
        deals_df.where(
            f"deal_id is not null and deal_status = '{OPEN}' and is_archived is not true"
        )
        .withColumns({name: flag.eqNullSafe(True) for name, flag in flags.items()})
        .where(" or ".join(flags))
        .select("deal_id", "hubspot_owner_id", *detail_columns)
    )
    order_by = [F.desc("effective_amount"), "deal_id"]
    ranked_df = with_windows(
        neglected_df, ["hubspot_owner_id"], order_by, owner_rank=Rank()
    )
    return ranked_df.select(
        "deal_id", "hubspot_owner_id", "owner_rank", *detail_columns
    )


def explode_assignees(staged_df: DataFrame) -> DataFrame:
    """Return one row per deal and distinct owner or team. A deal's ``credit_share`` sums to 1 for each kind."""

    def parse_assignees(kind: str) -> Column:
        primary_column, list_column = ASSIGNEE_COLUMNS[kind]
        trimmed_ids = F.transform(
            F.split(F.concat_ws(";", primary_column, list_column), ";"),
            lambda x: F.trim(x),
        )
        distinct_ids = F.array_remove(F.array_distinct(trimmed_ids), "")
        return F.struct(
            F.lit(kind).alias("kind"),
            F.trim(primary_column).alias("main_id"),
            distinct_ids.alias("ids"),
        )

    return (
        staged_df.where("deal_id is not null")
        .select("deal_id", F.inline(F.array(*map(parse_assignees, ASSIGNEE_COLUMNS))))
        .withColumn("credit_share", F.try_divide(F.lit(1), F.size("ids")))
        .withColumn("assignee_id", F.explode("ids"))
        .selectExpr(
            "deal_id",
            "kind",
            "assignee_id",
            "assignee_id <=> main_id as is_primary",
            "credit_share",
        )
    )


def deal_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the deals' owner and team lists into a bridge table, so that co-owners can share the credit."""
    return explode_assignees(create_staged_deals_view(spark, data_dir))


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank deal owners within their team by won value, with their open value and win rate."""
    return rank_owners(create_enriched_deals_view(spark, data_dir))


def neglected_open_deals(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    contact_limit_days: int = 30,
) -> DataFrame:
    """Rank each owner's open deals that are overdue, stalled or not recently contacted."""
    return build_work_lists(
        create_enriched_deals_view(spark, data_dir, run_at),
        to_utc_date(run_at),
        contact_limit_days,
    )
