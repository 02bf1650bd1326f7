"""Deal-level models for win probability, days to close and missing amounts.

Each trains on the deals before a cutoff and scores the rest, so its error is measured on later deals.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.defaults import utc_midnight
from martwright.functions.dates import utc_date
from martwright.operators.windows import SkewAwareWindows
from martwright.plans.deals.enrichment import OPEN, WON
from martwright.plans.deals.staging import create_staged_deals_view
from martwright.plans.history.versions import build_deal_timelines
from martwright.plans.predictions.training import LinearModel, ModelStore
from martwright.sources.raw import read_raw

TRAIN_BEFORE = utc_midnight(2025, 7, 1)

_DESCRIPTIVE_FEATURES = [
    "pipeline_id",
    "deal_source",
    "deal_type",
    "project_type",
    "analytics_source",
]
_INITIAL_FEATURES = [
    *_DESCRIPTIVE_FEATURES,
    "deal_stage_id",
    "contacts_class",
    "amount_class",
    "planned_days_class",
]

WIN_MODEL = LinearModel(
    _INITIAL_FEATURES, baseline_feature="deal_source", prior=0.5, logistic=True
)
CYCLE_MODEL = LinearModel(_INITIAL_FEATURES, baseline_feature="pipeline_id")
AMOUNT_MODEL = LinearModel(
    [*_DESCRIPTIVE_FEATURES, "contacts_class"], baseline_feature="project_type"
)


def _log2_bucket(value: Column) -> Column:
    """Bucket positive values by floor(log2) to limit the influence of outliers on a linear model."""
    return F.when(value > 0, F.floor(F.log2(value)))


def _get_first_and_last_states(versions: DataFrame) -> DataFrame:
    features = versions.withColumns(
        {
            "contacts_class": _log2_bucket(F.col("num_associated_contacts")),
            "amount_class": _log2_bucket(F.col("effective_amount")),
            "planned_days_class": _log2_bucket(
                F.datediff("close_date", utc_date("valid_from"))
            ),
        }
    )
    return features.groupBy("deal_id").agg(
        F.min_by(
            F.struct("valid_from", "deal_status", *_INITIAL_FEATURES), "valid_from"
        ).alias("first"),
        F.max_by("deal_status", "valid_from").alias("last_status"),
        F.min(F.when(F.col("deal_status") != OPEN, F.col("valid_from"))).alias(
            "first_closed_at"
        ),
    )


def get_initial_states(
    timelines: SkewAwareWindows, train_before: datetime
) -> DataFrame:
    """Return first-version features and the ``won`` and ``actual_days`` outcomes of initially open deals."""
    deals = timelines.transform(_get_first_and_last_states).rows()
    return deals.where(F.col("first.deal_status") == OPEN).select(
        "deal_id",
        *(f"first.{feature}" for feature in _INITIAL_FEATURES),
        F.when(F.col("last_status") != OPEN, F.col("last_status") == WON).alias("won"),
        F.datediff(utc_date("first_closed_at"), utc_date("first.valid_from")).alias(
            "actual_days"
        ),
        (F.col("first.valid_from") < F.lit(train_before)).alias("is_training"),
    )


def predict_wins(
    timelines: SkewAwareWindows, store: ModelStore, train_before: datetime
) -> DataFrame:
    """Return the predicted win probability and actual outcome of deals first seen at or after the cutoff."""
    examples = get_initial_states(timelines, train_before).withColumn(
        "label", F.col("won").cast("double")
    )
    return WIN_MODEL.score(examples, store).selectExpr(
        "deal_id", "score as win_probability", "won"
    )


def predict_days_to_close(
    timelines: SkewAwareWindows, store: ModelStore, train_before: datetime
) -> DataFrame:
    """Return the predicted and actual days to close of deals first seen at or after the cutoff."""
    examples = get_initial_states(timelines, train_before).withColumn(
        "label", F.log1p("actual_days")
    )
    scored = CYCLE_MODEL.score(examples, store)
    return scored.selectExpr(
        "deal_id", "expm1(greatest(score, 0)) as predicted_days", "actual_days"
    )


def estimate_amounts(
    staged_deals: DataFrame, store: ModelStore, train_before: datetime
) -> DataFrame:
    """Estimate amounts for staged deals that lack a positive amount or were not created before the cutoff."""
    has_positive_amount = F.col("amount") > 0
    examples = staged_deals.where("deal_id is not null").select(
        "deal_id",
        "amount",
        *_DESCRIPTIVE_FEATURES,
        _log2_bucket(F.col("num_associated_contacts")).alias("contacts_class"),
        F.when(has_positive_amount, F.log("amount")).alias("label"),
        (has_positive_amount & (F.col("created_at") < F.lit(train_before)))
        .eqNullSafe(True)
        .alias("is_training"),
    )
    return AMOUNT_MODEL.score(examples, store).selectExpr(
        "deal_id", "amount", "exp(score) as estimated_amount"
    )


def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train and apply a model that predicts a new deal's win probability from its first version."""
    timelines = build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    return predict_wins(
        timelines, ModelStore(spark, "deal_win_model", output), train_before
    )


def deal_cycle_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train and apply a model that predicts a new deal's days to close from its first version."""
    timelines = build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    return predict_days_to_close(
        timelines, ModelStore(spark, "deal_cycle_model", output), train_before
    )


def deal_amount_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Estimate missing deal amounts, for which the marts use zero or a fallback value."""
    store = ModelStore(spark, "deal_amount_model", output)
    return estimate_amounts(
        create_staged_deals_view(spark, data_dir), store, train_before
    )
