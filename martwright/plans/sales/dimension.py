"""The company dimension referenced by the deal bridge table, with each company's most frequent name and code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import name_key
from martwright.operators.joins import skew_aware_lookup
from martwright.plans.deals.enrichment import resolve_company_id
from martwright.plans.deals.staging import create_staged_deals_view
from martwright.plans.sales.associations import linked_company_ids
from martwright.sources.tables import publish
from martwright.workspace import materialize, new_scratch_path


def build_company_dimension(staged_df: DataFrame) -> DataFrame:
    """Return one row per associated company, taking its name and code only from deals where it is the primary company.

    Picks the most frequent name, ignoring case and whitespace, then its most frequent spelling. Ties go to the value
    that sorts first. Companies with the same name are not merged, and ``namesakes`` counts the others.
    """
    is_primary = F.col("company_id").eqNullSafe(resolve_company_id())
    associations_df = staged_df.where("deal_id is not null").withColumn(
        "company_id", F.explode(linked_company_ids())
    )
    primary_attributes = (
        F.when(is_primary, F.col(name)).alias(name)
        for name in ("company_name", "company_code")
    )
    candidates_df = materialize(
        associations_df.groupBy(
            "company_id", is_primary.alias("is_primary"), *primary_attributes
        ).count()
    )

    spelling_counts_df = _count_by_company(candidates_df, "company_name").withColumn(
        "name_key", name_key(F.col("company_name"))
    )
    name_counts_df = (
        spelling_counts_df.where("name_key != ''")
        .groupBy("company_id", "name_key")
        .agg(
            F.sum("count").alias("count"),
            F.expr("min(struct(-count, company_name)).company_name as company_name"),
        )
    )
    deal_counts_df = candidates_df.groupBy("company_id").agg(
        F.sum("count").alias("linked_deals"),
        F.expr("sum(if(is_primary, count, 0)) as primary_deals"),
    )
    code_counts_df = _count_by_company(
        candidates_df.where("company_code != ''"), "company_code"
    )
    named_df = deal_counts_df.join(
        _get_most_frequent(name_counts_df, "name_key", "company_name"),
        "company_id",
        "left",
    )
    companies_df = materialize(
        named_df.join(
            _get_most_frequent(code_counts_df, "company_code"), "company_id", "left"
        )
    )

    companies_per_name_df = (
        companies_df.where("name_key is not null").groupBy("name_key").count()
    )
    return skew_aware_lookup(
        companies_df, companies_per_name_df, ["name_key"], "left"
    ).selectExpr(
        "company_id",
        "company_name",
        "name_key",
        "company_code",
        "linked_deals",
        "primary_deals",
        "coalesce(count - 1, 0) as namesakes",
    )


def _count_by_company(candidates_df: DataFrame, column: str) -> DataFrame:
    return candidates_df.groupBy("company_id", column).agg(
        F.sum("count").alias("count")
    )


def _get_most_frequent(counts_df: DataFrame, *columns: str) -> DataFrame:
    most_frequent_df = counts_df.groupBy("company_id").agg(
        F.min(F.struct(-F.col("count"), *columns)).alias("best")
    )
    return most_frequent_df.select(
        "company_id", *(f"best.{column}" for column in columns)
    )


def company_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the company dimension table, with one canonical name and code per company."""
    companies_df = build_company_dimension(create_staged_deals_view(spark, data_dir))
    return publish(
        companies_df, f"{output or new_scratch_path(spark)}/company_dimension"
    )
