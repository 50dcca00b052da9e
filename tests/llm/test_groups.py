import random

import pytest

from footfall.llm import disjoint_sets, groups
from tests.compare import rows
from tests.llm.corpus import table


@pytest.mark.parametrize("method", [groups.connect, disjoint_sets.union_find])
def test_finds_chain_and_star_components_across_tasks(spark, monkeypatch, method):
    monkeypatch.setattr(disjoint_sets, "LINKS_PER_TASK", 50)
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(599, leaf) for leaf in range(500, 599)],
        (-1, -2),
        (-2, -1),
        (700, 700),
    ]
    expected = [
        (-1, -2),
        *[(node, 0) for node in range(1, 100)],
        *[(node, 500) for node in range(501, 600)],
    ]
    assert rows(method(table(spark, "a long, b long", edges))) == expected


def test_pivot_is_bucket_member_with_most_neighbors(spark):
    members_df = table(
        spark,
        "bucket long, node long",
        [(1, 1), (1, 2), (1, 9), (2, 9), (2, 3), (3, 1)],
    )
    assert rows(groups.with_pivots(members_df)) == [(1, 1, 9), (1, 2, 9), (2, 3, 9)]


def test_generates_pairs_only_for_members_outside_largest_group(spark):
    members = [(0, node, 0) for node in range(3000)] + [
        (0, 5000, 5000),
        (0, 5001, 5001),
        (1, 1, 0),
        (1, 2, 0),
    ]
    pairs_df = groups.find_cross_group_pairs(
        table(spark, "bucket long, node long, group long", members),
        lambda a, b: a.node > 0,
    )
    assert pairs_df.count() == 2 * 3000 + 1
