"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to an entire table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.bpe import count_ids, round_trip
from martwright.llm.jaccard_join import cluster_near_duplicates
from martwright.llm.language import LanguageModel, fit_languages, identify_languages
from martwright.llm.merges import resolve_tokenizer_path
from martwright.llm.neighbours import nearest_neighbours
from martwright.llm.packing import pack_documents
from martwright.llm.sharding import assign_shards
from martwright.llm.tables import is_held_out, read_table
from martwright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from martwright.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# DuckDB SQL equivalent of ``get_url_verdicts`` that evaluates every rule against every page.
URL_VERDICTS_SQL = f"""
with rules (verdict, host, path) as (
    values {", ".join(str((rule.verdict, rule.host, rule.path)) for rule in URL_RULES)}
),
located as (
    select
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select located.*, winner.rule, coalesce(winner.verdict, 'allow') as verdict
from located
left join lateral (
    select rules.host || rules.path as rule, rules.verdict
    from rules
    where ends_with('.' || located.host, '.' || rules.host) and starts_with(located.path, rules.path)
    order by length(rule) desc
    limit 1
) as winner on true
"""


def get_url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_stride``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.where(F.col("vec_id") % query_stride == 0), k
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 4,096-token sequences, with a checksum of its token ids."""
    pieces_df = pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    result = round_trip("text", resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        count_ids(result["ids"]).alias("n_tokens"),
        F.sha2(result["ids"], 256).alias("ids_sha256"),
        F.sha2(result["decoded"], 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    predictions_df = identify_languages(
        read_table(spark, data_dir, "documents"), train_language_model(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, in byte-balanced shards partitioned by language, source and length.

    The partition tree is rebuilt when the shard count changes, so ``grown_shard`` (a row's shard after adding
    shards) is null.
    """
    manifest_df = assign_shards(
        read_table(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        num_shards,
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out of training."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on the documents in the training split."""
    return fit_languages(read_table(spark, data_dir, "documents").where(~is_held_out()))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in the training split."""
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` using the word tokenizer and return the pieces with their token ids."""
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
