import random
import re
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import minhash, near_duplicates
from footfall.llm.arrays import GOLDEN_GAMMA, splitmix64
from footfall.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}
            if words
            else set()
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = corpus.reference_connected_components(
        range(len(shingle_sets)), edges
    )
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 120)
    long_text = generate_text(rng, 200_000)
    edit_chain = []
    for _ in range(12):
        edit_chain.append(
            replace_random_words(rng, edit_chain[-1], 2)
            if edit_chain
            else generate_text(rng, 90)
        )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(60)],
        *[replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(60)],
        *[
            "one two three four five six seven",
            "ONE two three\tfour five six seven eight",
        ],
        *[
            "a b c d e f",
            "a b c d e f g",
            "x y z",
            "x y z ",
            "x y",
            "x " * 50,
            "x " * 5,
        ],
        *[long_text, replace_random_words(rng, long_text, 500), long_text[:500_000]],
    ]
    return rng.sample(texts, len(texts))


def test_duplicate_groups_match_brute_force(spark):
    assert rows(
        find_near_duplicates(documents(spark, generate_edge_case_texts()))
    ) == brute_force_deduplicate(generate_edge_case_texts())


def test_large_corpus_plans_match_brute_force(spark, large_corpus_plans):
    texts = [text for text in generate_edge_case_texts() if len(text or "") < 10_000]
    assert rows(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_deduplicate(texts)


def test_candidate_pairs_are_bounded_for_large_group_and_shared_passage(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    rng = random.Random(1)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    texts = [original, *[replace_random_words(rng, original, 2) for _ in range(999)]]
    texts += [f"{passage} {generate_text(rng, 30)}" for _ in range(1000)]
    assert find_near_duplicates(documents(spark, texts)).filter("kept").count() == 1001
    assert sum(pair_counts) < 8 * len(texts)


def test_drop_near_duplicates_preserves_columns_null_keys_and_identical_rows(spark):
    docs = table(
        spark,
        "doc_id long, text string",
        [(None, "a b"), (2, "a b"), (1, "A B"), (1, "A B"), (3, None)],
    )
    actual = (
        drop_near_duplicates(corpus.with_conflicting_columns(docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in actual] == [None, 1, 1, 3]
    corpus.assert_conflicting_columns_preserved(actual)


def test_early_stopping_matches_full_permutation_signature():
    signature_size = 16
    hash_sets = [
        splitmix64(np.arange(count, dtype=np.uint64) + 1)
        for count in (1, 2, 7, 40, 500)
    ]
    for elements, signature in zip(
        hash_sets, minhash.signatures(hash_sets, signature_size)
    ):
        expected = [minhash.UNSET] * signature_size
        for element in elements:
            permutation = list(range(signature_size))
            for rank, random_bits in enumerate(
                splitmix64(
                    element + np.arange(signature_size, dtype=np.uint64) * GOLDEN_GAMMA
                ).tolist()
            ):
                swap_index = rank + (
                    (random_bits & 0xFFFFFF) * (signature_size - rank) >> 24
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 40 | random_bits >> 24
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    elements = np.random.default_rng(0).integers(
        2**64, size=(2000, 40), dtype=np.uint64
    )
    estimates = (
        minhash.signatures(elements[:, :30], 128)
        == minhash.signatures(elements[:, 10:], 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.25 / 128
