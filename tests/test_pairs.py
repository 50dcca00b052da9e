"""Tests that compare frequent-pair mining and set similarity joins with brute-force Python results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from footfall.operators import pairs, skew
from tests.compare import assert_same_rows, rows
from tests.sites import make_df


def frequent_pairs(spark, baskets: list[list[str]], min_support: int):
    lines_df = make_df(
        spark, "line string", [(" ".join(basket),) for basket in baskets]
    )
    return pairs.find_frequent_pairs(
        pairs.deduplicate_baskets(lines_df.select(F.split("line", " ").alias("items"))),
        min_support,
    )


@pytest.mark.parametrize(
    ("large_basket", "min_support"), [(1000, 1), (1, 2), (5, 3), (5, 4)]
)
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    spark, monkeypatch, large_basket, min_support
):
    monkeypatch.setattr(pairs, "LARGE_BASKET", large_basket)
    monkeypatch.setattr(pairs, "ITEMS_PER_PIECE", 4)
    rng = random.Random(min_support)
    baskets = [
        [f"item-{n}" for n in rng.choices(range(40), k=rng.choice([1, 2, 4, 9, 25]))]
        for _ in range(40)
    ]
    baskets += rng.choices(baskets, k=15)
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = sorted(
        (a, b, item_counts[a], item_counts[b], support)
        for (a, b), support in pair_counts.items()
        if support >= min_support
    )
    assert rows(frequent_pairs(spark, baskets, min_support)) == expected


def test_large_baskets_do_not_cause_pair_explosion(spark):
    items = [f"item-{n}" for n in range(40_000)]
    baskets = [
        items,
        items[1:],
        *[[item] for item in items],
        ["item-1", "item-2"],
        ["item-0", "item-3"],
    ]
    assert rows(frequent_pairs(spark, baskets, 3)) == [("item-1", "item-2", 4, 4, 3)]


def make_memberships_df(spark, sets: dict[int, set[int]]):
    return make_df(
        spark,
        "set_id bigint, member bigint",
        [(set_id, m) for set_id, members in sets.items() for m in members],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(pairs, "SMALL_SET", 10)
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 5)
    rng = random.Random(0)
    base_sets = [
        rng.sample(range(80), rng.choice([2, 4, 6, 12, 40])) for _ in range(15)
    ]
    sets = {
        set_id: {member for member in rng.choice(base_sets) if rng.random() < 0.8}
        | {-1}
        for set_id in range(150)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), jaccard)
        for a, b in combinations(sets, 2)
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert expected
    assert_same_rows(
        rows(pairs.similar_sets(make_memberships_df(spark, sets), threshold)), expected
    )


def test_member_shared_by_all_sets_does_not_cause_pair_explosion(spark):
    sets = {set_id: {-1, 2 * set_id, 2 * set_id + 1} for set_id in range(60_000)} | {
        -5: {-1, 0, -7}
    }
    assert rows(
        pairs.similar_sets(make_memberships_df(spark, sets), 0.5, min_size=3)
    ) == [(-5, 0, 2, 0.5)]


def test_high_frequency_members_generate_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_common_members = pairs._common_members

    def spy_common_members(candidates_df, sized_sets_df):
        candidate_counts.append(candidates_df.count())
        return original_common_members(candidates_df, sized_sets_df)

    monkeypatch.setattr(pairs, "_common_members", spy_common_members)
    rng = random.Random(0)
    sets = {set_id: {100 + set_id, *rng.sample(range(40), 5)} for set_id in range(2000)}
    expected = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 4]
    assert [
        row[:2]
        for row in rows(pairs.similar_sets(make_memberships_df(spark, sets), 0.5))
    ] == expected
    # Half of the two million possible pairs share a high-frequency member, such as a crawler.
    assert candidate_counts[0] < 50_000
