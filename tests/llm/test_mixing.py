import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm import mixing
from footfall.llm.mixing import CorpusMixer
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import table

DOCS = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def test_plan_caps_targets_and_redistributes_excess(spark):
    docs = table(
        spark,
        DOCS,
        [(1, "a", 10), (2, "b", 150), (3, None, 800), (4, "d", 40), (5, "e", None)],
    )
    weights = table(
        spark,
        WEIGHTS,
        [("a", 5), ("b", 1), (None, 1), ("d", None), ("e", 1), ("absent", 9)],
    )
    targets = {
        (source, budget): target
        for source, budget, _, target, *_ in rows(
            CorpusMixer().plan(docs, weights, [1, 9])
        )
    }
    assert [targets[source, 1] for source in ("a", "b", None, "d", "e")] == [
        20,
        300,
        680,
        0,
        0,
    ]
    assert [targets[source, 9] for source in ("a", "b", None, "d", "e")] == [
        20,
        300,
        1600,
        0,
        0,
    ]


@pytest.mark.parametrize("bits_per_pass", [4, 12])
def test_threshold_samples_match_hash_order_and_nest_across_budgets(
    spark, monkeypatch, request, bits_per_pass
):
    monkeypatch.setattr(mixing, "BITS_PER_PASS", bits_per_pass)
    if bits_per_pass == 4:
        request.getfixturevalue("large_corpus_plans")
    rng = random.Random(0)
    budgets = [0, 0.2, 0.5, 1.5]
    input_rows = [
        (n, rng.choice(["hot"] * 5 + ["a", "b", None]), rng.choice([0, 1, 9, 50, 400]))
        for n in range(2000)
    ]
    docs = table(spark, DOCS, input_rows).withColumn(
        "order", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    )
    plan = CorpusMixer().plan(
        docs,
        table(spark, WEIGHTS, [("hot", 2), ("a", 5), ("b", 1), (None, 0.5)]),
        budgets,
    )

    previous_copies = Counter()
    for budget in budgets:
        cumulative_sizes = Counter()
        for row in sorted(
            CorpusMixer().assign(docs, plan, budget).collect(),
            key=lambda row: row.order,
        ):
            full_epochs, remainder = divmod(row.target, row.source_size)
            assert not row.size or row.copies == full_epochs + (
                cumulative_sizes[row.source] + row.size / 2 <= remainder
            )
            assert previous_copies[row.doc_id] <= row.copies <= 2
            cumulative_sizes[row.source] += row.size
            previous_copies[row.doc_id] = row.copies
    assert (
        Counter(
            doc_id
            for (doc_id,) in CorpusMixer()
            .mix(docs, plan, 1.5)
            .select("doc_id")
            .collect()
        )
        == +previous_copies
    )


def test_samples_duplicate_and_null_keys_consistently_and_preserves_columns(spark):
    docs = corpus.with_conflicting_columns(
        table(spark, DOCS, [(key, "a", 10) for key in (None, None, 1, 1)])
    )
    plan = CorpusMixer().plan(docs, table(spark, WEIGHTS, [("a", 1)]), [0.5])
    actual = (
        CorpusMixer()
        .assign(docs.withColumn("copies", F.lit(9)), plan, 0.5)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.copies for row in actual] in ([0, 0, 1, 1], [1, 1, 0, 0])
    corpus.assert_conflicting_columns_preserved(actual)
    corpus.assert_conflicting_columns_preserved(
        CorpusMixer().mix(docs, plan, 0.5).collect()
    )
