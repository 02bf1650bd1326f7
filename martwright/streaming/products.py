"""Streaming jobs for the product pipeline: response ingestion and incremental catalog mart maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import join_null_safe
from martwright.plans.products.catalog import (
    ADDITIVE_TOTALS,
    compute_catalog_metrics,
    aggregate_category_totals,
)
from martwright.plans.products.ingest import build_raw_product_rows
from martwright.plans.products.responses import ATTEMPT_ORDER
from martwright.plans.products.staging import LOAD_ORDER, cast_products
from martwright.sources.payloads import PRODUCT_COLUMNS, with_verdict
from martwright.sources.tables import KeyedTable, Table
from martwright.streaming.job import StreamJob
from martwright.streaming.replay import replay
from martwright.streaming.winners import (
    SortedTable,
    build_pushdown_filter,
    get_new_max_rows,
    with_previous_max,
)
from martwright.workspace import materialize, new_scratch_path

# Valid responses are deduplicated per run, and invalid responses per run and response ID.
_DEDUP_KEYS = ["run_id", "unusable_id"]


class ProductIngestStream(StreamJob):
    """Upserts the products from each run's highest-priority response and quarantines invalid responses.

    A valid response from the primary source replaces the fallback's rows however late it arrives. A selected response
    with no products is stored as one placeholder row, so that it also replaces them. No stored table is read.
    """

    source = "product_responses"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.products = KeyedTable(spark, f"{output}/raw_products", ["run_id"])
        self.quarantine = KeyedTable(
            spark, f"{output}/response_quarantine", ["response_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Deduplication keeps the maximum row, so invert the attempt order.
        precedence = F.struct(*map(F.bitwise_not, ATTEMPT_ORDER))
        unusable_id = F.when(F.col("verdict") != "ok", F.col("response_id"))
        responses_df = with_verdict(stream_df).withColumns(
            {"unusable_id": unusable_id, "precedence": precedence}
        )
        return with_previous_max(responses_df, _DEDUP_KEYS, ["precedence"])

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        updates_df = self._settle(
            get_new_max_rows(batch_df, _DEDUP_KEYS, ["precedence"]).drop(
                "unusable_id", "precedence"
            )
        )
        self.quarantine.upsert(
            updates_df.where("verdict != 'ok'").drop("product_count"), tag
        )
        valid_df = updates_df.where("verdict = 'ok'")
        self.products.upsert(
            build_raw_product_rows(valid_df, "run_id", *ATTEMPT_ORDER, keep_empty=True),
            tag,
        )

    def read(self) -> DataFrame:
        products_df = self.products.read().where("element_no is not null")
        return products_df.select(
            "run_id",
            "element_no",
            "response_id",
            *PRODUCT_COLUMNS,
            "rating_rate",
            "rating_count",
            "_ingested_at",
        )


class CatalogMartStream(StreamJob):
    """Maintains the catalog mart incrementally by adding new product rows and retracting the rows they replace.

    Each category stores its running ``totals``. A minimum or maximum price cannot be retracted, so a category
    is recomputed when either is removed and no new row matches or extends that bound.
    """

    source = "raw_products"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.products = SortedTable(spark, f"{output}/current_products", ["product_id"])
        self.mart = Table(spark, f"{output}/catalog_mart")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_previous_max(
            cast_products(stream_df), self.products.keys, LOAD_ORDER
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.products.upsert(
            self._settle(get_new_max_rows(batch_df, self.products.keys, LOAD_ORDER)),
            tag,
        )
        if not self.mart.exists():
            self._publish(aggregate_category_totals(self.products.read()), tag)
        elif not self.mart.is_tagged(tag):
            self._publish(self._updated_totals(), tag)

    def read(self) -> DataFrame:
        return self.mart.read().drop("totals")

    def _publish(self, totals_df: DataFrame, tag: str) -> None:
        self.mart.replace(
            compute_catalog_metrics(
                totals_df.withColumn("totals", F.struct(*ADDITIVE_TOTALS)), "totals"
            ),
            tag,
        )

    def _updated_totals(self) -> DataFrame:
        stored_df = self.mart.read().select(
            "product_category", "totals.*", "min_product_price", "max_product_price"
        )
        added_df = aggregate_category_totals(self.products.last_upsert()).selectExpr(
            "*",
            "min_product_price as lowest_added",
            "max_product_price as highest_added",
        )
        retracted_df = aggregate_category_totals(
            self.products.last_replaced()
        ).selectExpr(
            "product_category",
            *(f"-{total} as {total}" for total in ADDITIVE_TOTALS),
            "min_product_price as lowest_removed",
            "max_product_price as highest_removed",
        )
        min_price = F.min("min_product_price")
        max_price = F.max("max_product_price")
        is_min_stale = (F.min("lowest_removed") <= min_price) & ~F.min(
            "lowest_added"
        ).eqNullSafe(min_price)
        is_max_stale = (F.max("highest_removed") >= max_price) & ~F.max(
            "highest_added"
        ).eqNullSafe(max_price)
        categories_df = materialize(
            stored_df.unionByName(added_df, allowMissingColumns=True)
            .unionByName(retracted_df, allowMissingColumns=True)
            .groupBy("product_category")
            .agg(
                *(F.sum(total).alias(total) for total in ADDITIVE_TOTALS),
                min_price.alias("min_product_price"),
                max_price.alias("max_product_price"),
                (is_min_stale | is_max_stale).eqNullSafe(True).alias("lost_extreme"),
            )
            .where("product_count > 0")
        )
        valid_df = categories_df.where("not lost_extreme").drop("lost_extreme")
        stale_df = categories_df.where("lost_extreme")
        if stale_df.isEmpty():
            return valid_df
        stale_filter = build_pushdown_filter(
            stale_df.select("product_category"), F.col("product_category").eqNullSafe
        )
        recomputed_df = aggregate_category_totals(
            self.products.read().where(stale_filter)
        )
        return valid_df.unionByName(
            join_null_safe(recomputed_df, stale_df, ["product_category"], "left_semi")
        )


def stream_product_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw responses through the ingestion stream and return the stored product rows."""
    return replay(ProductIngestStream(spark, new_scratch_path(spark)), data_dir)


def stream_catalog_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the product loads through the catalog mart stream and return the mart."""
    return replay(CatalogMartStream(spark, new_scratch_path(spark)), data_dir)
