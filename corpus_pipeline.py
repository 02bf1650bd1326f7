"""Build training sequences from raw documents: filter by language and toxicity, deduplicate, then pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory used to train the models.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.language import filter_known_languages
from martwright.llm.queries import (
    train_language_model,
    pack_for_training,
    train_toxicity_model,
)
from martwright.llm.tables import read_table
from martwright.llm.toxicity import drop_toxic
from martwright.session import build_session
from martwright.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return filter_known_languages(docs, train_language_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each segment with its token IDs and their checksum."""
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
