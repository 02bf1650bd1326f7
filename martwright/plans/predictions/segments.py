"""Company segmentation by deal activity, won value and open value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.deals.enrichment import create_enriched_deals_view
from martwright.plans.sales.companies import aggregate_company_totals
from martwright.workspace import materialize

FEATURE_COLUMNS = ["deal_count", "won_value", "open_value"]


def segment_companies(companies: DataFrame, segments: int) -> DataFrame:
    """Cluster companies using k-means on log-transformed, standardised features.

    The log transform prevents very large companies from forming singleton clusters. Segments are numbered from 1
    in descending order of centroid won value.
    """
    companies = materialize(companies.select("company_id", *FEATURE_COLUMNS))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    # Rounding error can give a constant feature a tiny nonzero standard deviation, so compare min and max instead.
    stddev_exprs = (
        F.when(F.min(value) < F.max(value), F.stddev_pop(value))
        for value in log_features
    )
    means, stddevs = companies.agg(
        F.array(*map(F.avg, log_features)), F.array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return companies.withColumn("segment", F.lit(1))

    scaled = (
        (value - mean) / std if std else F.lit(0.0)
        for value, mean, std in zip(log_features, means, stddevs)
    )
    features_df = companies.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=segments, seed=0, tol=1e-2).fit(features_df)
    won_values = [
        centroid[FEATURE_COLUMNS.index("won_value")]
        for centroid in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(won_values)), key=won_values.__getitem__, reverse=True
    )
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int")
    return model.transform(features_df).select(
        "company_id", *FEATURE_COLUMNS, segment.alias("segment")
    )


def company_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment companies by deal activity, won value and open value."""
    return segment_companies(
        aggregate_company_totals(create_enriched_deals_view(spark, data_dir)), segments
    )
