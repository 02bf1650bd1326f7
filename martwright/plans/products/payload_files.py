"""Land API responses as JSON files and read products from them.

The landing directory holds JSON Lines files partitioned by payload shape. Each line is one response.
Batching many responses per file avoids the small files problem, and storing each body as a string
prevents a truncated body from corrupting subsequent lines.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.products.responses import deduplicate_responses
from martwright.sources.payloads import explode_products, with_verdict
from martwright.sources.raw import read_raw
from martwright.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

_LINE_SCHEMA = "response_id bigint, payload_shape string, http_status int, body string"


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to the landing directory, partitioned by payload shape."""
    records = responses.selectExpr(
        "response_id",
        "payload_shape",
        "http_status",
        "body",
        "if(payload_shape in ('list', 'object'), payload_shape, 'unknown') as shape",
    )
    records.write.mode("append").partitionBy("shape").json(landing_dir)


def read_landed_products(
    spark: SparkSession, landing_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return the products from valid landed responses and the count of rejected responses per verdict."""
    records = (
        spark.read.schema(_LINE_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(landing_dir)
    )
    responses = materialize(with_verdict(deduplicate_responses(records)))
    rejected_counts = responses.where("verdict != 'ok'").groupBy("verdict").count()
    return explode_products(responses.where("verdict = 'ok'"), "response_id"), dict(
        rejected_counts.collect()
    )


def read_payload_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the responses as JSON files and read products of both payload shapes into one nested schema."""
    landing_dir = f"{output or new_scratch_path(spark)}/landed_responses"
    land_responses(read_raw(spark, data_dir, "product_responses"), landing_dir)
    products, rejected_counts = read_landed_products(spark, landing_dir)
    if rejected_counts:
        log.warning(
            "Rejected %d landed responses: %s",
            sum(rejected_counts.values()),
            rejected_counts,
        )
    return products
