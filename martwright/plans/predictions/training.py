"""Train and save a model, score with the saved copy, and record holdout metrics."""

import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.files import Folder
from martwright.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of cardinality and avoids a pass to build a vocabulary.
NUM_HASH_BUCKETS = 2**15
# Ridge penalty expressed as an equivalent row count; shrinks rare categories towards the overall mean.
PRIOR_ROWS = 10
MAX_ITERATIONS = 25


@dataclass(frozen=True)
class ModelQuality:
    """Holdout errors of a model and a simple baseline. Both are None if the holdout set is empty."""

    metric: str
    held_out_rows: int
    model: float | None
    baseline: float | None


class ModelStore:
    """Stores each training run's artifacts in a unique directory so earlier models are never overwritten."""

    def __init__(self, spark: SparkSession, name: str, output: str | None = None):
        self.name = name
        self.folder = Folder(
            spark, f"{output or new_scratch_path(spark)}/{name}/{uuid.uuid4().hex}"
        )

    def train(self, stages: Sequence, train_df: DataFrame) -> PipelineModel:
        """Fit and save the pipeline, then return the reloaded model."""
        path = f"{self.folder.path}/model"
        Pipeline(stages=list(stages)).fit(train_df).save(path)
        return PipelineModel.load(path)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a tabular model artifact as Parquet and return the reloaded DataFrame."""
        path = f"{self.folder.path}/model/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def report(self, quality: ModelQuality) -> None:
        """Save the holdout metrics with the model and log them, as a warning if the baseline performs better."""
        self.folder.create_json("quality.json", asdict(quality))
        is_worse = quality.model is not None and quality.model > quality.baseline
        log.log(
            logging.WARNING if is_worse else logging.INFO,
            "%s in %s: %s",
            self.name,
            self.folder.path,
            quality,
        )


@dataclass(frozen=True)
class LinearModel:
    """Ridge or logistic regression on categorical features, treating null as a separate category.

    The baseline predicts the mean training label for each ``baseline_feature`` value. If there are no training
    rows, no model is fitted and every score defaults to ``prior``.
    """

    features: Sequence[str]
    baseline_feature: str
    prior: float = 0.0
    logistic: bool = False

    def score(self, examples: DataFrame, store: ModelStore) -> DataFrame:
        """Train on the labelled ``is_training`` rows and return the non-training rows with a ``score`` column."""
        string_features = {
            name: F.coalesce(F.col(name).cast("string"), F.lit("\0"))
            for name in self.features
        }
        examples = materialize(examples.withColumns(string_features))
        train_df = examples.where("is_training and label is not null")
        row_count, label_mean = train_df.agg(F.count("*"), F.avg("label")).first()
        if row_count == 0:
            return examples.where("not is_training").withColumn(
                "score", F.lit(self.prior)
            )

        regression = (
            LogisticRegression(family="binomial")
            if self.logistic
            else LinearRegression()
        )
        regression.setParams(
            regParam=PRIOR_ROWS / row_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=NUM_HASH_BUCKETS,
        )
        score = (
            vector_to_array(F.col("probability"))[1]
            if self.logistic
            else F.col("prediction")
        )
        scored = (
            store.train([hasher, regression], train_df)
            .transform(examples)
            .withColumn("score", score)
        )
        store.report(self._quality(scored, label_mean))
        return scored.where("not is_training")

    def _quality(self, scored: DataFrame, overall_mean: float) -> ModelQuality:
        """Compute model and baseline errors from per-group moments to avoid joining group means back to the rows."""
        groups = scored.where("label is not null").groupBy(self.baseline_feature)
        moments = groups.agg(
            F.expr(
                f"coalesce(avg(label) filter (where is_training), {overall_mean!r}d) as guess"
            ),
            F.expr("count_if(not is_training) as held_out"),
            F.expr("avg(label) filter (where not is_training) as mean"),
            F.expr("var_pop(label) filter (where not is_training) as variance"),
            F.expr(
                "sum(pow(score - label, 2)) filter (where not is_training) as squared_error"
            ),
        )
        holdout_count, *errors = moments.selectExpr(
            "sum(held_out)",
            "try_divide(sum(squared_error), sum(held_out))",
            "try_divide(sum(held_out * (variance + pow(mean - guess, 2))), sum(held_out))",
        ).first()
        if self.logistic:
            return ModelQuality("mean squared error", holdout_count, *errors)
        return ModelQuality(
            "root mean squared error",
            holdout_count,
            *(error and math.sqrt(error) for error in errors),
        )
