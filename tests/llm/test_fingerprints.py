import math
import random
from collections import Counter

from pyspark.sql import functions as F

from footfall.llm.fingerprints import (
    HASH_SPACE_SIZE,
    LexiconSubsets,
    build_lexicon,
    fingerprint,
    fingerprint_similarity,
)
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

WORDS = sorted(set(generate_text(random.Random(0), 3000).split()))


def lexicon_of(spark, words: list[str]):
    return table(spark, "word string", zip(words)).select(
        F.xxhash64("word").alias("term")
    )


def compute_fingerprints(spark, texts: list[str | None]) -> list:
    docs_df = corpus.with_conflicting_columns(documents(spark, texts))
    return sorted(fingerprint(docs_df, lexicon_of(spark, WORDS)).collect())


def test_lexicon_contains_terms_within_idf_range(spark):
    rng = random.Random(0)
    texts = [
        ", ".join(rng.choices(WORDS[:200], range(200), k=30)).title() for _ in range(60)
    ] + [None, ""]
    doc_freqs = Counter(
        word for text in texts if text for word in set(text.lower().split(", "))
    )
    expected_words = [
        word
        for word, count in doc_freqs.items()
        if 1.5 <= math.log(len(texts) / count) <= 3
    ]
    assert 0 < len(expected_words) < len(doc_freqs)
    assert rows(build_lexicon(documents(spark, texts), 1.5, 3)) == rows(
        lexicon_of(spark, expected_words)
    )


def test_fingerprint_ignores_order_case_duplicates_and_out_of_lexicon_terms(spark):
    text = " ".join(WORDS[:100])
    results = compute_fingerprints(
        spark, [text, f"{'; '.join(reversed(WORDS[:100])).upper()} xyz {text} " * 3000]
    )
    assert results[0].fingerprint == results[1].fingerprint


def test_fingerprint_has_one_hash_per_matching_subset(spark):
    hashes = [term for (term,) in lexicon_of(spark, WORDS[:100]).collect()]
    subset_ids = {
        math.floor(
            LexiconSubsets().narrow_per_halving * math.log2(term % HASH_SPACE_SIZE + 1)
        )
        for term in hashes
    }
    (result,) = compute_fingerprints(spark, [" ".join(WORDS[:100])])
    assert len(set(result.fingerprint.split("-"))) == 1 + LexiconSubsets().wide + len(
        subset_ids
    )


def test_wide_subset_signature_usually_matches_after_adding_one_term(spark):
    original, *extended = compute_fingerprints(
        spark, [" ".join([*WORDS[:100], word]) for word in WORDS[99:300]]
    )
    matches = [
        [a == b for a, b in zip(original.signatures, row.signatures)]
        for row in extended
    ]
    assert not any(match[0] for match in matches)
    assert 0.7 < sum(map(any, matches)) / len(matches) < 0.9


def test_similarity_decreases_as_overlap_decreases(spark):
    shifts = (0, 3, 100, 200)
    starts = range(0, 2400, 120)
    results = compute_fingerprints(
        spark,
        [
            " ".join(WORDS[start + shift :][:200])
            for start in starts
            for shift in shifts
        ],
    )
    pairs = [
        (i % 4, results[i - i % 4].fingerprint, row.fingerprint)
        for i, row in enumerate(results)
    ]
    means_df = (
        table(spark, "shift int, a string, b string", pairs)
        .groupBy("shift")
        .agg(F.avg(fingerprint_similarity("a", "b")))
    )
    identical, near_duplicate, half_overlap, disjoint = (
        mean for _, mean in rows(means_df)
    )
    assert identical == 1 > near_duplicate > 0.6 > half_overlap > 0.03 > disjoint == 0


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark):
    results = [
        row.fingerprint for row in compute_fingerprints(spark, EDGE_CASE_TEXTS * 2)
    ]
    assert results[: len(EDGE_CASE_TEXTS)] == results[len(EDGE_CASE_TEXTS) :]
    assert results[0] == results[1] and len(set(results)) == len(EDGE_CASE_TEXTS) - 1


def test_deduplicates_rows_and_allows_null_or_duplicate_keys(spark):
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(None, WORDS[0]), (1, WORDS[0]), (1, WORDS[0]), (1, WORDS[1])],
    )
    results = rows(fingerprint(docs_df, lexicon_of(spark, WORDS)))
    assert [row[0] for row in results] == [None, 1, 1] and len(
        {row[2] for row in results}
    ) == 2
