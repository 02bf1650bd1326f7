"""Self-join a corpus on the Jaccard similarity of word n-grams and cluster its near duplicates.

1. Signatures are computed in a single scan, and identical texts are deduplicated and counted.
2. Labels are range-partitioned and sorted into LSH forest tries, and each leaf is matched to a node (``lsh_forest``).
3. Texts in each node are prefiltered and then compared exactly, in tiles of bounded size (``tiles``).
4. Tiles emit link counts and spanning edges instead of all pairs. Clusters are the edges' connected components.

Texts are lowercased and split on whitespace, and are never truncated. A text shorter than one shingle, including an
empty text, forms a single shingle. Null texts never match.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.lsh_forest import SYMBOL_BYTES, LshForest
from martwright.llm.tasks import map_texts, text_or_empty
from martwright.llm.tiles import find_links
from martwright.operators.components import connected_components
from martwright.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_null_safe,
    skew_aware_lookup,
)
from martwright.workspace import materialize, materialize_narrow, materialize_result

# Rows with the same key are duplicates of one document.
_DOCUMENT_KEY = ["doc_id", "digest"]
# Maximum size, in 64-bit words, of the bitmap used to broadcast a set of ids.
_BITMAP_WORDS = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs`` (doc_id, text).

    Two rows are linked if their similarity is at least the forest's threshold. ``n_links`` counts a row's links,
    including those to exact duplicates. Each cluster is a connected component, and ``class_id`` is its minimum id.
    Ids may be null or duplicated: every row counts as a document. Other columns are ignored, and empty input gives
    empty output.
    """
    clustered = materialize_result(lambda: _classify(docs, forest), materialize_narrow)
    return clustered.select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    The row with the minimum id is kept, with null ids sorting last. If that row has duplicates, only one is kept.
    """
    clustered = materialize_result(lambda: _classify(docs, forest), materialize_narrow)
    id_stats = clustered.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max("leads").alias("leads")
    )
    # Nearly all rows can be filtered by id alone. Rows with null or duplicate ids are disambiguated by text.
    excluded = materialize_narrow(
        id_stats.where("doc_id is null or rows > 1 or not leads")
    )
    excluded_count, has_ambiguous_leaders = excluded.agg(
        F.count("*"), F.max("leads")
    ).first()
    excluded_ids = excluded.select("doc_id")
    excluded_ids = (
        F.broadcast(excluded_ids)
        if excluded_count <= MAX_BROADCAST_KEYS
        else excluded_ids
    )
    retained_docs = (
        docs.dropna(subset="doc_id")
        .join(excluded_ids, "doc_id", "left_anti")
        .select(docs["*"])
    )
    if not has_ambiguous_leaders:
        return retained_docs

    leaders = join_null_safe(
        clustered.where("leads").distinct(),
        excluded.select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
    keyed_docs = docs.select(
        "doc_id", _text_digest().alias("digest"), F.struct(docs["*"]).alias("row")
    )
    return retained_docs.union(
        _select_one_per_key(keyed_docs, leaders.select(_DOCUMENT_KEY)).select("row.*")
    )


def _text_digest() -> Column:
    """Return a 128-bit digest of the text. For null text, return a digest of the id that is one byte shorter."""
    text_hash = F.sha2("text", 256)
    id_hash = F.sha2(F.concat_ws("", "doc_id"), 256)
    return F.unhex(
        F.coalesce(F.substring(text_hash, 1, 32), F.substring(id_hash, 1, 30))
    )


def _prefilter_by_id(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter to the ids in ``wanted`` to reduce a later shuffle. Allows false positives but no false negatives."""
    word = F.pmod(F.xxhash64("doc_id"), F.lit(_BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, pmod(hash(doc_id), 64))")
    bitmap = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return df.join(
        F.broadcast(bitmap),
        (word == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _select_one_per_key(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one row of ``df`` per document key in ``wanted``. Duplicates are combined before the shuffle."""
    deduplicated = _prefilter_by_id(df, wanted).dropDuplicates(_DOCUMENT_KEY)
    return join_null_safe(deduplicated, wanted, _DOCUMENT_KEY, "left_semi")


def _classify(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Return each row's document key, ``class_id``, ``n_links`` and ``leads`` (true for cluster representatives)."""
    docs = docs.select("doc_id", _text_digest().alias("digest"), "text")
    signature = map_texts(
        "text", forest.sign, "size long, labels binary, sketch binary"
    )
    signatures = materialize(
        docs.select(
            *_DOCUMENT_KEY,
            F.isnotnull("text").alias("has_text"),
            signature.alias("signature")
        )
    )
    first_row = F.min(F.struct(F.isnull("doc_id").alias("has_no_id"), *_DOCUMENT_KEY))
    texts = signatures.groupBy("digest", "has_text").agg(
        F.count("*").alias("copies"),
        first_row.alias("first_row"),
        F.first("signature").alias("signature"),
    )
    texts = materialize_narrow(
        texts.select("digest", "has_text", "copies", "first_row", "signature.*")
    )

    matched = materialize_narrow(_match_leaves(texts.where("has_text"), forest))
    distinct_texts = texts.select(
        "digest", "first_row.doc_id", "copies", "size", "sketch"
    )
    links = materialize_narrow(
        find_links(matched, distinct_texts, partial(_with_texts, docs=docs), forest)
    )
    clustered = skew_aware_lookup(
        signatures.select(_DOCUMENT_KEY),
        materialize_narrow(_assign_clusters(texts, links)),
        ["digest"],
    )
    is_leader_expr = "doc_id <=> leader.doc_id and digest = leader.digest as leads"
    return clustered.selectExpr(
        *_DOCUMENT_KEY, "leader.doc_id as class_id", "n_links", is_leader_expr
    )


def _match_leaves(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Match leaves to trie nodes. The digest in the sort key lets the range partitioner split skewed labels."""
    label_bytes = max(forest.depths) * SYMBOL_BYTES
    labels = F.array(
        *(
            F.substring("labels", tree * label_bytes + 1, label_bytes)
            for tree in range(forest.trees)
        )
    )
    sort_keys = ["tree", "label", "digest"]
    leaves = texts.select("digest", "size", F.posexplode(labels).alias("tree", "label"))
    tries = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(sort_keys)
    schema = "digest binary, size long, tree int, node long"
    return tries.mapInArrow(lambda batches: map(forest.match, batches), schema)


def _with_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch each member's text from the first row that has it. The id in the join key avoids skew from duplicates."""
    join_key = F.xxhash64(*_DOCUMENT_KEY).alias("row_key")
    candidates = _prefilter_by_id(docs.drop("digest"), members).withColumn(
        "digest", _text_digest()
    )
    texts = candidates.select(
        join_key, "digest", text_or_empty("text").alias("text")
    ).dropDuplicates(["row_key", "digest"])
    return (
        members.select("*", join_key)
        .join(texts, ["row_key", "digest"])
        .drop("row_key", "doc_id")
    )


def _assign_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cluster representative (``leader``) and ``n_links`` for each distinct text."""
    components = connected_components(links.select("digest", "root")).toDF(
        "digest", "component"
    )
    link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
    linked = materialize_narrow(
        texts.select("digest", "first_row")
        .join(link_counts, "digest")
        .join(components, "digest")
    )
    leaders = linked.groupBy("component").agg(F.min("first_row").alias("leader"))
    assignments = skew_aware_lookup(linked, leaders, ["component"]).select(
        "digest", "leader", "links"
    )
    return texts.join(assignments, "digest", "left").select(
        "digest",
        F.coalesce("leader", "first_row").alias("leader"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
