"""Validate and parse the two JSON payload shapes returned by the product APIs.

- ``list``: ``[{"id", ..., "image", "rating": {"rate", "count"}}, ...]``
- ``object``: ``{"products": [{"id", ..., "thumbnail", "rating", "stock"}, ...]}``
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.casts import text_to_bigint, text_to_double
from martwright.functions.json import (
    STRICT_JSON_OPTIONS,
    is_json,
    quote_lossy_numbers,
    unshield,
)

# Scalars are parsed as strings and cast afterwards: numbers may be quoted or unquoted, and a
# malformed one must null only its own field.
_SHARED_FIELDS = (
    "id string, title string, price string, description string, category string"
)
PRODUCT_SCHEMAS = {
    "list": f"struct<{_SHARED_FIELDS}, image string, rating struct<rate string, count string>>",
    "object": f"struct<{_SHARED_FIELDS}, thumbnail string, rating string, stock string>",
}
PRODUCT_COLUMNS = ["id", "title", "price", "description", "category", "image"]
# Matches a text field whose value is neither a string nor null, or a Unicode escape that could be part of a key.
_UNUSUAL_TEXT_FIELD_PATTERN = (
    r'"(?:title|description|category|image|thumbnail)"\s*+:\s*+[^"n]|\\u00[67]'
)


def _normalize_body() -> Column:
    """Return the body with its products under the ``products`` key, or null for an unknown shape."""
    shape = F.col("payload_shape")
    body = F.col("body")
    return F.when(
        shape == "list", F.concat(F.lit('{"products":'), body, F.lit("}"))
    ).when(shape == "object", body)


def with_verdict(responses_df: DataFrame) -> DataFrame:
    """Validate each response, adding its ``verdict`` and, if that is 'ok', its ``product_count``.

    The first failed check sets the verdict: 'no_answer', 'http_error', 'bad_json' or 'bad_shape'. An
    object without a ``products`` key counts as an empty response. Product fields are not validated here.
    """
    parsed_outline = F.from_json(
        _normalize_body(),
        "products array<struct<id string>>, _corrupt_record string",
        STRICT_JSON_OPTIONS,
    )
    products = F.col("_outline.products")
    has_valid_shape = F.col("_outline._corrupt_record").isNull() & F.coalesce(
        F.forall(products, lambda product: product.isNotNull()),
        ~F.array_contains(F.json_object_keys(_normalize_body()), "products"),
    )
    verdict = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") >= 400, "http_error")
        .when(~F.col("_is_json"), "bad_json")
        .when(has_valid_shape, "ok")
        .otherwise("bad_shape")
    )
    return (
        responses_df.withColumn(
            "_is_json", F.when(F.col("http_status") < 400, is_json(F.col("body")))
        )
        .withColumn("_outline", F.when(F.col("_is_json"), parsed_outline))
        .withColumn("verdict", verdict)
        .withColumn(
            "product_count",
            F.expr(
                "if(verdict = 'ok', coalesce(array_size(_outline.products), 0L), null)"
            ),
        )
        .drop("_is_json", "_outline")
    )


def extract_product_json() -> Column:
    """Return each product in a valid response as a JSON string, regardless of its fields."""
    return F.transform(
        F.from_json(
            quote_lossy_numbers(_normalize_body()),
            "products array<string>",
            STRICT_JSON_OPTIONS,
        )["products"],
        unshield,
    )


def explode_products(
    responses_df: DataFrame, *keep_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode valid responses to one row per product: ``keep_columns``, then a schema common to both shapes.

    ``element_no`` is 1-based and ``rating`` is a struct of ``rate`` and ``count``. With ``keep_empty``,
    a response without products yields one row with a null ``element_no``.
    """

    def parse_products(
        shape: str, image_path: str, rate_path: str, count_path: str
    ) -> Column:
        def normalize_product(product: Column) -> Column:
            field_paths = {
                **{name: name for name in PRODUCT_COLUMNS},
                "image": image_path,
                "rate": rate_path,
                "count": count_path,
            }
            return F.struct(
                *(
                    _get_nested_field(product, path).alias(name)
                    for name, path in field_paths.items()
                )
            )

        parsed = F.from_json(
            "_document",
            f"products array<{PRODUCT_SCHEMAS[shape]}>",
            STRICT_JSON_OPTIONS,
        )
        return F.when(
            F.col("payload_shape") == shape,
            F.transform(parsed["products"], normalize_product),
        )

    products = F.coalesce(
        parse_products(
            "list",
            image_path="image",
            rate_path="rating.rate",
            count_path="rating.count",
        ),
        parse_products(
            "object", image_path="thumbnail", rate_path="rating", count_path="stock"
        ),
    )
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    document = F.when(
        F.col("body").rlike(_UNUSUAL_TEXT_FIELD_PATTERN),
        quote_lossy_numbers(_normalize_body()),
    ).otherwise(_normalize_body())

    def get_field_text(name: str) -> Column:
        return unshield(F.col("_product")[name])

    exploded_df = responses_df.withColumn("_document", document).select(
        *keep_columns, explode_fn(products).alias("_index", "_product")
    )
    return exploded_df.select(
        *keep_columns,
        (F.col("_index") + 1).alias("element_no"),
        text_to_bigint(get_field_text("id")).alias("id"),
        get_field_text("title").alias("title"),
        text_to_double(get_field_text("price")).alias("price"),
        *(
            get_field_text(name).alias(name)
            for name in ("description", "category", "image")
        ),
        F.struct(
            *(
                text_to_double(get_field_text(name)).alias(name)
                for name in ("rate", "count")
            )
        ).alias("rating"),
    )


def _get_nested_field(struct: Column, path: str) -> Column:
    for name in path.split("."):
        struct = struct[name]
    return struct


def flatten_rating(products_df: DataFrame) -> DataFrame:
    """Flatten the ``rating`` struct into the columns ``rating_rate`` and ``rating_count``."""
    rating_columns = {
        "rating_rate": F.col("rating.rate"),
        "rating_count": F.col("rating.count"),
    }
    return products_df.withColumns(rating_columns).drop("rating")
