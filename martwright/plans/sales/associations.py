"""Deal associations with companies, contacts and line items, and the account groups derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.json import array_values, value_kind, value_text
from martwright.operators.components import connected_components
from martwright.operators.joins import skew_aware_lookup
from martwright.plans.deals.enrichment import resolve_company_id, with_status_and_value
from martwright.plans.deals.staging import create_staged_deals_view
from martwright.workspace import materialize

ID_ARRAY_COLUMNS = {
    "company": "company_ids_json",
    "contact": "contact_ids_json",
    "line_item": "line_items_json",
}


def _associations(*kinds: str) -> Column:
    """Build an array of a staged deal's associations of the given kinds plus its primary company, without deduplicating.

    Non-empty strings and integers are valid ids, so 7 and "7" are equal. Other elements are skipped.
    """

    def build_association(
        kind: str, associated_id: Column, element_no: Column
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            associated_id.alias("associated_id"),
            element_no.cast("int").alias("element_no"),
        )

    def parse_id_array(kind: str) -> Column:
        def parse_element(element: Column, index: Column) -> Column:
            is_id = (value_kind(element) == "string") | value_text(element).rlike(
                r"\A-?\d+\z"
            )
            return build_association(
                kind, F.when(is_id, value_text(element)), index + 1
            )

        return F.transform(array_values(F.col(ID_ARRAY_COLUMNS[kind])), parse_element)

    primary = F.array(
        build_association("company", F.col("primary_company_id"), F.lit(None))
    )
    associations = F.flatten(
        F.array_compact(F.array(primary, *map(parse_id_array, kinds)))
    )
    return F.filter(associations, lambda x: x["associated_id"] != "")


def linked_company_ids() -> Column:
    """Return a staged deal's distinct associated company ids, as they appear in the bridge table."""
    return F.array_distinct(_associations("company")["associated_id"])


def build_bridge(staged_df: DataFrame) -> DataFrame:
    """Return one row per deal, kind and associated id. ``element_no`` is null for a primary company not in the array."""
    deals_df = staged_df.where("deal_id is not null").withColumn(
        "main_company", resolve_company_id()
    )
    # Staging has already partitioned the rows by deal, so this grouping adds no shuffle.
    grouped_associations = (
        deals_df.select(
            "deal_id", "main_company", F.inline(_associations(*ID_ARRAY_COLUMNS))
        )
        .withColumn(
            "is_primary", F.expr("kind = 'company' and associated_id <=> main_company")
        )
        .groupBy("deal_id", "kind", "associated_id")
    )
    return grouped_associations.agg(
        F.min("element_no").alias("element_no"), F.max("is_primary").alias("is_primary")
    )


def group_into_accounts(staged_df: DataFrame) -> DataFrame:
    """Assign each deal to an account group using connected components over shared companies and contacts.

    The graph's nodes are companies and contacts, not deals: each deal only adds edges from its smallest node to
    its others. A company with millions of deals is therefore one node, and no deal pairs are generated.
    """
    # 'company' sorts before 'contact', so companies become the hub nodes that graph contraction starts from.
    node_ids = F.transform(
        _associations("company", "contact"),
        lambda x: F.concat_ws(":", x.kind, x.associated_id),
    )
    deals_df = materialize(
        with_status_and_value(staged_df.where("deal_id is not null"))
        .select("deal_id", "effective_amount", node_ids.alias("parties"))
        .withColumn(
            "node",
            F.coalesce(F.array_min("parties"), F.concat(F.lit("deal:"), "deal_id")),
        )
    )
    components_df = connected_components(deals_df.select("node", F.explode("parties")))
    members_df = materialize(
        skew_aware_lookup(
            deals_df.drop("parties"), components_df, ["node"], "left"
        ).selectExpr(
            "deal_id", "effective_amount", "coalesce(component, node) as account"
        )
    )
    accounts_df = members_df.groupBy("account").agg(
        F.min("deal_id").alias("group_id"),
        F.count("*").alias("group_deals"),
        F.sum("effective_amount").alias("group_value"),
    )
    return skew_aware_lookup(
        members_df.drop("effective_amount"), accounts_df, ["account"]
    ).drop("account")


def deal_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the deals' JSON id arrays into a bridge table to companies, contacts and line items."""
    return build_bridge(create_staged_deals_view(spark, data_dir))


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deals into accounts through shared companies and contacts, and sum each account's value."""
    return group_into_accounts(create_staged_deals_view(spark, data_dir))
