"""Data quality checks for deals that pass the model tests but still distort the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import name_key
from martwright.operators.joins import skew_aware_lookup
from martwright.operators.latest import latest_per_key
from martwright.operators.windows import Rank
from martwright.plans.deals.enrichment import (
    create_enriched_deals_view,
    resolve_company_id,
    with_status_and_value,
)
from martwright.plans.deals.staging import (
    VERSION_COLUMNS,
    VERSION_ORDER,
    from_raw,
    cast_deals,
)
from martwright.plans.history.versions import group_extracts_by_deal
from martwright.sources.raw import read_raw
from martwright.workspace import materialize

# Violation predicate for each rule, evaluated on enriched deals. A null result is not a violation.
CONSISTENCY_RULES = {
    "won_and_lost": "is_closed_won and is_closed_lost",
    "decided_but_open": "(is_closed_won or is_closed_lost) and is_closed is not true",
    "closed_without_date": "is_closed and close_at is null",
    "closed_before_created": "created_to_close_days < 0",
    "negative_amount": "effective_amount < 0",
    "probability_out_of_range": "deal_stage_probability not between 0 and 1",
    "value_not_weighted": "amount is null and effective_amount != 0",
}


def find_rule_violations(deals: DataFrame) -> DataFrame:
    """Return one row per enriched deal and violated consistency rule."""
    violations = F.array(
        *(
            F.when(F.expr(predicate), rule)
            for rule, predicate in CONSISTENCY_RULES.items()
        )
    )
    return deals.select(
        "deal_id",
        F.explode(violations).alias("rule_name"),
        "deal_status",
        "effective_amount",
        "hubspot_owner_id",
    ).where("rule_name is not null")


def find_outdated_deals(raw_deals: DataFrame) -> DataFrame:
    """Return deals whose staged row is not the most recently edited version, with the number of newer versions."""

    def deduplicate_edits(extracts: DataFrame) -> DataFrame:
        return latest_per_key(extracts, ["deal_id", "edited_at"], VERSION_ORDER)

    def get_staged_and_latest_edits(edits: DataFrame) -> DataFrame:
        edit = F.struct("edit_no", "edited_at", "airbyte_raw_id")
        return edits.groupBy("deal_id").agg(
            F.max_by(edit, F.struct(*VERSION_ORDER)).alias("staged"),
            F.max(edit).alias("newest"),
        )

    deals = (
        group_extracts_by_deal(raw_deals)
        .select(
            F.coalesce("hs_last_modified_at", "updated_at").alias("edited_at"),
            *VERSION_ORDER
        )
        .transform(deduplicate_edits)
        .with_windows(["edited_at"], edit_no=Rank())
        .transform(get_staged_and_latest_edits)
        .rows()
    )
    return deals.where("staged.edited_at < newest.edited_at").selectExpr(
        "deal_id",
        "staged.airbyte_raw_id as staged_raw_id",
        "staged.edited_at as staged_edited_at",
        "newest.airbyte_raw_id as newest_raw_id",
        "newest.edited_at as newest_edited_at",
        "newest.edit_no - staged.edit_no as hidden_versions",
    )


def find_duplicates(deals: DataFrame) -> DataFrame:
    """Return deals that share a company and normalised name, with the id of the oldest deal in each group."""
    match_keys = ["company_id", "name_key"]
    keyed = deals.withColumns(
        {"company_id": resolve_company_id(), "name_key": name_key(F.col("deal_name"))}
    )
    candidates = materialize(
        keyed.select("deal_id", *match_keys, "created_at", "effective_amount")
    ).where("deal_id is not null and company_id is not null and name_key != ''")
    creation_order = F.struct(F.isnull("created_at"), "created_at", "deal_id")
    groups = candidates.groupBy(match_keys).agg(
        F.min(creation_order)["deal_id"].alias("original_deal_id"),
        F.count("*").alias("group_size"),
    )
    return skew_aware_lookup(
        candidates.drop("created_at"), groups.where("group_size > 1"), match_keys
    ).select(
        "deal_id", *match_keys, "original_deal_id", "group_size", "effective_amount"
    )


def find_missing_from_generation(raw_deals: DataFrame, generation: int) -> DataFrame:
    """Return the staged row of each deal that only appears in sync generations before ``generation``."""
    is_live = F.coalesce(from_raw("airbyte_generation_id") >= generation, F.lit(True))
    extracts = cast_deals(
        raw_deals.where("id is not null").withColumn("is_live", is_live),
        only=VERSION_COLUMNS,
    )
    # Live rows take precedence. If the selected row is not live, the deal has no live rows and this is its staged row.
    deduplicated = latest_per_key(extracts, ["deal_id"], ["is_live", *VERSION_ORDER])
    return with_status_and_value(cast_deals(deduplicated.where("not is_live"))).select(
        "deal_id",
        F.col("airbyte_extracted_at").alias("last_extracted_at"),
        "deal_status",
        "effective_amount",
        "weighted_pipeline_amount",
        "hubspot_owner_id",
    )


def deleted_deals(
    spark: SparkSession, data_dir: str, generation: int | None = None
) -> DataFrame:
    """Find deals that are missing from the latest full CRM sync but are still counted in the marts.

    ``generation`` identifies that sync and defaults to the highest sync generation in the data.
    """
    raw_deals = read_raw(spark, data_dir, "raw_deals")
    if generation is None:
        generation = raw_deals.agg(
            F.zeroifnull(F.max(from_raw("airbyte_generation_id")))
        ).first()[0]
    return find_missing_from_generation(raw_deals, int(generation))


def deal_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current deals with inconsistent flags, amounts or dates."""
    return find_rule_violations(create_enriched_deals_view(spark, data_dir))


def late_row_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals whose staged row is stale because an older version was extracted after a newer one."""
    return find_outdated_deals(read_raw(spark, data_dir, "raw_deals"))


def duplicate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deals entered under different ids, which are double-counted in the marts."""
    return find_duplicates(create_enriched_deals_view(spark, data_dir))
