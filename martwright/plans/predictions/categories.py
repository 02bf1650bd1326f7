"""Suggest a category for the products that lack one.

The classifier is multinomial naive Bayes, stored as a sparse table with one row per observed category-term pair.
Categories are free text and can have high cardinality, so they are never collected onto a single node.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import utc_midnight
from martwright.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small
from martwright.plans.predictions.training import ModelStore, ModelQuality
from martwright.plans.products.staging import stg_products
from martwright.workspace import materialize

TRAINING_CUTOFF = utc_midnight(2026, 4, 1)

NUM_HASH_BUCKETS = 2**14
SMOOTHING = 0.1


def _hash_terms() -> Column:
    """Feature-hash all distinct title and description tokens, prefixed by field, and the log2 price bucket."""

    def tokenize(field: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(f"product_{field}", F.lit(""))), F.lit(r"(\p{L}+)")
        )
        return F.transform(
            F.array_distinct(tokens), lambda token: F.concat(F.lit(f"{field}:"), token)
        )

    price = F.col("product_price")
    price_bucket = F.concat_ws(
        ":", F.lit("price"), F.when(price > 0, F.floor(F.log2(price)))
    )
    terms = F.concat(tokenize("title"), tokenize("description"), F.array(price_bucket))
    return F.transform(
        terms, lambda term: F.pmod(F.hash(term), F.lit(NUM_HASH_BUCKETS))
    )


def suggest_categories(
    products: DataFrame, store: ModelStore, train_before: datetime
) -> DataFrame:
    """Train on the labelled products loaded before the cutoff, and classify all others.

    A product that shares no term with any category falls back to the most frequent category.
    """
    is_labelled = F.col("product_category") != ""
    examples = materialize(
        products.where("product_id is not null").select(
            "product_id",
            "product_category",
            _hash_terms().alias("terms"),
            (is_labelled & (F.col("ingested_at") < F.lit(train_before)))
            .eqNullSafe(True)
            .alias("is_training"),
        )
    )
    categories, weights = _train(examples.where("is_training"), store)
    majority_class = categories.agg(
        F.min_by("category", F.struct(-F.col("products"), "category"))
    ).first()[0]

    scoring_set = examples.where("not is_training")
    predicted_category = F.coalesce("category", F.lit(majority_class)).alias(
        "predicted_category"
    )
    classified = scoring_set.join(
        _classify(scoring_set, categories, weights), "product_id", "left"
    )
    suggestions = materialize(
        classified.select("product_id", "product_category", predicted_category)
    )

    def error_rate(prediction: Column) -> Column:
        return F.avg((F.col("product_category") != prediction).cast("int"))

    holdout = suggestions.where(is_labelled)
    metrics = holdout.agg(
        F.count("*"),
        error_rate(F.col("predicted_category")),
        error_rate(F.lit(majority_class)),
    ).first()
    store.report(ModelQuality("share misclassified", *metrics))
    return suggestions


def _train(training_set: DataFrame, store: ModelStore) -> tuple[DataFrame, DataFrame]:
    """Fit and save the model: each category's unseen-term log probability, and the increment for each observed term."""
    training_set = training_set.withColumn(
        "category_key", F.xxhash64("product_category")
    )
    unseen_log_prob = F.log(
        SMOOTHING / (F.sum(F.size("terms")) + SMOOTHING * NUM_HASH_BUCKETS)
    )
    categories = training_set.groupBy("category_key").agg(
        F.min("product_category").alias("category"),
        F.count("*").alias("products"),
        unseen_log_prob.alias("unseen"),
    )
    category_terms = training_set.select(
        "category_key", F.explode("terms").alias("term")
    )
    weights = category_terms.groupBy("category_key", "term").agg(
        F.log1p(F.count("*") / SMOOTHING).alias("weight")
    )
    return store.save_table("categories", categories), store.save_table(
        "weights", weights
    )


def _classify(
    products: DataFrame, categories: DataFrame, weights: DataFrame
) -> DataFrame:
    """Predict each product's most likely ``category`` among those that share a term with it."""
    weight_sums = (
        products.select(
            "product_id",
            F.size("terms").alias("term_count"),
            F.explode("terms").alias("term"),
        )
        .join(broadcast_if_small(weights, MAX_BROADCAST_KEYS), "term")
        .groupBy("product_id", "term_count", "category_key")
        .agg(F.sum("weight").alias("weight"))
    )
    score = F.log("products") + F.col("term_count") * F.col("unseen") + F.col("weight")
    # Round so that floating-point summation order does not affect tie-breaking.
    best_category = F.min_by("category", F.struct(-F.round(score, 9), "category"))
    candidates = weight_sums.join(broadcast_if_small(categories), "category_key")
    return candidates.groupBy("product_id").agg(best_category.alias("category"))


def product_category_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Suggest a category from title, description and price for products that lack one."""
    store = ModelStore(spark, "product_category_model", output)
    return suggest_categories(stg_products(spark, data_dir), store, train_before)
