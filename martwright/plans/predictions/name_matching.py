"""Suggest companies for unlinked deals by fuzzy matching on company name.

Blocking avoids pairwise comparisons. Each name is hashed into signatures that similar names share, and each
signature is aggregated to its best candidate company before the join. The cost is therefore linear in the number
and length of the names, even under heavy skew, such as a third of all deals having the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.joins import skew_aware_lookup
from martwright.operators.stacking import union_with_label
from martwright.plans.deals.enrichment import resolve_company_id
from martwright.plans.deals.staging import create_staged_deals_view
from martwright.workspace import materialize

# Match rules in descending order of confidence.
MATCH_RULES = ["same_name", "same_words", "one_typo"]
# Legal suffixes and filler words, which are entered inconsistently.
STOP_WORDS = "ag and bv co corp corporation gmbh inc kg limited llc llp ltd plc sa sarl the".split()
# Accented Latin letters and their ASCII equivalents.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"
# In shorter names, a one-character difference usually indicates a different company.
MIN_LETTERS_FOR_TYPO = 6


def _normalize_name(name: Column) -> Column:
    """Lowercase the name, strip accents and punctuation, and collapse whitespace."""
    unaccented = F.translate(F.lower(name), ACCENTED + ".'", UNACCENTED)
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def _build_signatures(unique_names: DataFrame) -> DataFrame:
    """Return one row per ``name_key`` and ``signature``, with the ``rule_no`` of the match rule that produced it."""
    tokens = F.filter(F.split("spelling", " "), lambda token: ~token.isin(STOP_WORDS))
    names = unique_names.withColumn("words", tokens).withColumn(
        "letters", F.array_join("words", "")
    )
    sorted_tokens_hash = F.xxhash64(F.array_join(F.sort_array("words"), " "))
    signatures_by_rule = [
        names.select("name_key", F.col("name_key").alias("signature")),
        names.where("letters != ''").select(
            "name_key", sorted_tokens_hash.alias("signature")
        ),
        _hash_deletion_variants(
            names.where(F.length("letters") >= MIN_LETTERS_FOR_TYPO)
        ),
    ]
    return union_with_label("rule_no", dict(enumerate(signatures_by_rule)))


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Hash each name and all of its single-character deletion variants.

    Two names share a hash if one character was inserted, deleted, substituted or moved. A string's hash is the
    XOR of its (position, character) hashes. Deleting a character shifts the following ones left by one position,
    so two cumulative XORs produce all of a name's hashes in a single pass.
    """
    chars_with_sentinel = F.array_append(F.split("letters", ""), "")
    chars = names.select(
        "name_key", F.posexplode(chars_with_sentinel).alias("place", "letter")
    )
    char_hash, shifted_hash = (
        F.when(
            F.col("letter") != "", F.xxhash64(F.col("place") - shift, "letter")
        ).otherwise(0)
        for shift in (0, 1)
    )
    running_window = (
        Window.partitionBy("name_key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
    )
    return chars.select(
        "name_key", prefix_hash.bitwiseXOR(suffix_hash).alias("signature")
    ).distinct()


def _find_best_matches(signatures: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the ``best`` rule and candidate for each ``name_key`` that has a match in ``known_names``."""

    def get_best_by(candidates: DataFrame, *keys: str) -> DataFrame:
        return candidates.groupBy(*keys).agg(
            F.min("candidate").alias("candidate"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )

    companies = known_names.selectExpr(
        "name_key",
        "struct(-count as rank, company_id, name_key) as candidate",
        "company_id as lowest",
        "company_id as highest",
    )
    by_signature = get_best_by(
        signatures.join(get_best_by(companies, "name_key"), "name_key"),
        "rule_no",
        "signature",
    )
    # The best rule matches multiple companies if its minimum and maximum company ids differ.
    min_id = F.min(F.struct("rule_no", "lowest"))["lowest"]
    max_id = F.max(F.struct(-F.col("rule_no"), "highest"))["highest"]
    return (
        signatures.join(by_signature, ["rule_no", "signature"])
        .groupBy("name_key")
        .agg(
            F.min(F.struct("rule_no", "candidate")).alias("best"),
            (min_id != max_id).alias("is_ambiguous"),
        )
    )


def _bigram_similarity(left: str, right: str) -> Column:
    """Return the Jaccard similarity of the character bigrams of two name columns."""
    bigrams = [
        F.regexp_extract_all(F.concat(F.lit(" "), col, F.lit(" ")), F.lit("(?=(..))"))
        for col in (left, right)
    ]
    return F.size(F.array_intersect(*bigrams)) / F.size(F.array_union(*bigrams))


def suggest_companies(deals: DataFrame) -> DataFrame:
    """Return one row per unlinked deal with a company name; the suggestion is null if no known name matches.

    Candidates are ranked by match rule, then by most deals under the matched name, then by lowest company id.
    ``is_ambiguous`` is true if the same rule also matches another company.
    """
    normalized_name = _normalize_name(F.col("company_name")).alias("spelling")
    deal_names = deals.select(
        "deal_id",
        "company_name",
        resolve_company_id().alias("company_id"),
        normalized_name,
    )
    deal_names = materialize(deal_names.withColumn("name_key", F.xxhash64("spelling")))
    unlinked = deal_names.where(
        "deal_id is not null and company_id is null and trim(company_name) != ''"
    )
    non_empty_names = deal_names.where("spelling != ''")
    unique_names = non_empty_names.groupBy("name_key").agg(
        F.min("spelling").alias("spelling")
    )
    known_names = (
        non_empty_names.where("company_id is not null")
        .groupBy("name_key", "company_id")
        .count()
    )

    matches = (
        _find_best_matches(materialize(_build_signatures(unique_names)), known_names)
        .join(unique_names, "name_key")
        .join(
            unique_names.toDF("matched_key", "matched_name"),
            F.expr("matched_key = best.candidate.name_key"),
        )
        .withColumn("similarity", _bigram_similarity("spelling", "matched_name"))
    )
    return skew_aware_lookup(
        unlinked.select("deal_id", "company_name", "name_key"),
        matches,
        ["name_key"],
        "left",
    ).select(
        "deal_id",
        "company_name",
        F.col("best.candidate.company_id").alias("suggested_company_id"),
        "matched_name",
        F.get(F.lit(MATCH_RULES), "best.rule_no").alias("match_rule"),
        "similarity",
        (-F.col("best.candidate.rank")).alias("supporting_deals"),
        "is_ambiguous",
    )


def company_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a company id for deals that have only a company name by matching against linked deals."""
    return suggest_companies(create_staged_deals_view(spark, data_dir))
