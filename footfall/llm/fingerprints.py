"""I-Match fingerprints with randomised lexicons (Kolcz, Chowdhury and Alspector, KDD 2004).

Very common terms are uninformative and very rare ones are mostly noise, so the lexicon is limited to terms
within an inverse document frequency (IDF) range. A fingerprint hashes a text's sorted distinct terms for
several subsets of that lexicon. Uses built-in Spark functions only.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import let, terms
from footfall.operators.skew import lookup_join

HASH_SPACE_SIZE = 1 << 31


@dataclass(frozen=True)
class LexiconSubsets:
    """Configuration of the subsets that are hashed in addition to the full lexicon.

    Each of the `wide` subsets samples a fraction `wide_share` of the terms; texts that match on any of them
    are near duplicates. Narrow subsets randomly partition the lexicon into progressively smaller parts, halving
    in size every `narrow_per_halving` parts, so that some still match for texts that only partially overlap.
    """

    wide: int = 4
    wide_share: float = 2 / 3
    narrow_per_halving: int = 5


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0, text: str = "text"
) -> DataFrame:
    """Return the hash of each `term` whose IDF, ln(documents / documents with the term), is in the given range.

    Every row counts as a document, including null, empty and duplicate texts. Regardless of corpus size, the
    lexicon has at most exp(`max_idf`) times as many terms as an average document.
    """
    n_docs = docs.count()
    counts = (
        docs.select(F.explode(_term_hashes(F.col(text))).alias("term"))
        .groupBy("term")
        .count()
    )
    return counts.filter(
        F.col("count").between(n_docs * math.exp(-max_idf), n_docs * math.exp(-min_idf))
    ).select("term")


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    subsets: LexiconSubsets = LexiconSubsets(),
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return the `keys`, `signatures` and `fingerprint` of each document.

    `signatures` holds the hashes for the full lexicon and each wide subset, for use as join keys.
    `fingerprint` is a string of those hashes and the narrow subset hashes, for `fingerprint_similarity`.
    Identical texts have identical fingerprints. If no terms remain, the full text is hashed instead, so it
    matches only exact duplicates. Null text is treated as empty. Rows are deduplicated on keys (including
    null keys) and text; other columns are ignored. If `docs` is partitioned by a subset of the keys, no
    terms are shuffled.
    """
    full_text = F.coalesce(text, F.lit(""))
    key_aliases = [f"key{i}" for i in range(len(keys))]
    hashed = docs.select(*keys, F.xxhash64(full_text), _term_hashes(full_text)).toDF(
        *key_aliases, "text_hash", "terms"
    )
    occurrences = hashed.select(
        *key_aliases, "text_hash", F.posexplode_outer("terms").alias("position", "term")
    )
    term_codes = lexicon.select(
        "term", F.pmod("term", F.lit(HASH_SPACE_SIZE)).cast("int").alias("code")
    )
    doc_codes = (
        lookup_join(occurrences, term_codes, ["term"], "left")
        # Always keep the first row, so documents with no lexicon terms are not dropped.
        .filter(F.isnotnull("code") | (F.zeroifnull("position") == 0))
        .groupBy("text_hash", *key_aliases)
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
    )

    def sample_wide_subset(index: int) -> Column:
        threshold = round((2 * subsets.wide_share - 1) * (HASH_SPACE_SIZE - 1))
        return (
            F.filter("codes", lambda code: F.hash(F.lit(index), code) <= threshold)
            if index
            else F.col("codes")
        )

    signatures = F.transform(
        F.array(*map(sample_wide_subset, range(subsets.wide + 1))),
        lambda subset, index: F.xxhash64(
            index, subset, F.when(F.size(subset) == 0, F.col("text_hash"))
        ),
    )
    narrow_hashes = F.transform(
        _narrow_subsets(F.col("codes"), subsets.narrow_per_halving),
        lambda x: F.xxhash64(x),
    )
    hex_hashes = F.transform(
        F.concat("signatures", narrow_hashes), lambda x: F.lower(F.hex(x))
    )
    df = doc_codes.withColumn("signatures", signatures)
    return df.select(*key_aliases, "signatures", F.array_join(hex_hashes, "-")).toDF(
        *keys, "signatures", "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Dice coefficient of two fingerprints' hashes: 1 if identical, 0 if disjoint."""
    hashes = [F.split(value, "-") for value in (left, right)]
    return (
        2 * F.size(F.array_intersect(*hashes)) / (F.size(hashes[0]) + F.size(hashes[1]))
    )


def _term_hashes(text: Column) -> Column:
    return F.array_distinct(F.transform(terms(text), lambda term: F.xxhash64(term)))


def _narrow_subsets(codes: Column, subsets_per_halving: int) -> Column:
    """Split sorted codes into non-empty narrow subsets. Codes are random, so each subset is simply a code range."""

    def split_by_subset(subset_ids: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(subset_ids))
        return let(
            F.filter(
                indices,
                lambda i: ~F.get(subset_ids, i).eqNullSafe(F.get(subset_ids, i - 1)),
            ),
            slice_codes,
        )

    def slice_codes(bounds: Column) -> Column:
        return F.transform(
            F.array_remove(bounds, 0),
            lambda end, i: F.slice(codes, bounds[i] + 1, end - bounds[i]),
        )

    return let(
        F.transform(
            codes, lambda code: F.floor(subsets_per_halving * F.log2(code + 1.0))
        ),
        split_by_subset,
    )
