"""Tests for joins and rankings on skewed data, where one hot key holds a third of the rows."""

import random
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall import scratch
from footfall.operators import skew
from tests.compare import rows
from tests.sites import make_df


@pytest.fixture
def skewed(spark, small_hot_keys):
    """Yield a DataFrame with a hot key, a hot null key and many rare keys, with AQE partition coalescing disabled."""
    rng = random.Random(0)
    values = rng.sample(range(9999), 600)
    data = [
        (rng.choice(["hot", None, f"key-{rng.randrange(60)}"]), value)
        for value in values
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield make_df(spark, "key string, value bigint", data).repartition(3)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def group_values_by_key(df) -> dict:
    grouped = defaultdict(list)
    for key, value in rows(df):
        grouped[key].append(value)
    return grouped


def test_salting_distributes_hot_key_evenly(skewed):
    hot_keys = skew.HotKeys(skewed, ["key"])
    bucket_counts_df = hot_keys.scatter(skewed).groupBy(*hot_keys.salted_keys).count()
    assert bucket_counts_df.filter("key = 'hot'").count() == 8
    assert bucket_counts_df.select(F.max("count")).first()[0] < 50


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key string, name string",
        [("hot", "h"), (None, "n"), ("key-1", "k"), ("unused", "u")],
    )
    assert rows(skew.salted_join(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_matches_int_and_long_keys(spark, small_hot_keys):
    skewed_df = spark.range(100).withColumn("key", F.lit(7).cast("long"))
    lookup_df = spark.range(1).select(F.lit(7).cast("int").alias("key"))
    assert skew.salted_join(skewed_df, lookup_df, ["key"]).count() == 100


def test_numbers_rows_within_each_key(skewed):
    expected = {
        (key, value, n)
        for key, values in group_values_by_key(skewed).items()
        for n, value in enumerate(values)
    }
    actual = rows(skew.number_rows(skewed, ["key"], ["value"], "n"))
    assert set(actual) == expected and len(actual) == 600


def test_numbers_rows_globally_without_partition_keys(skewed):
    numbered_df = skew.number_rows(skewed, [], [F.desc("value")], "n")
    assert [n for _, n in rows(numbered_df.select("value", "n"))] == list(
        reversed(range(600))
    )


def test_with_next_row_adds_lead_value_per_key(skewed):
    expected = {
        (key, *pair)
        for key, values in group_values_by_key(skewed).items()
        for pair in zip(values, [*values[1:], None])
    }
    actual = rows(
        skew.with_next_row(skewed, ["key"], ["value"], ["value"]).withColumn(
            "next", F.col("next.value")
        )
    )
    assert set(actual) == expected and len(actual) == 600


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_block_join_distributes_single_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 100)
    left_df, right_df = (
        spark.range(1000).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    pairs_df = skew.block_join(left_df, right_df, "key")
    rows_per_task = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == pairs_df.distinct().count() == 1_000_000
        and max(rows_per_task) < 250_000
    )


def test_broadcasts_only_within_size_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    for width, is_broadcast in [(10, True), (1000, False)]:
        skew.broadcast_if_small(
            spark.range(10).selectExpr(f"map(id, array(repeat('x', {width}))) AS m")
        ).explain(True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
