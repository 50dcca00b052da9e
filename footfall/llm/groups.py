"""Builds connected components (groups) from hash buckets without an all-pairs comparison per bucket.

Each bucket member is first compared with the bucket's pivot only, which connects a group of near
duplicates in a linear number of comparisons. Pairs within a group are then redundant, so only members
outside a bucket's largest group need further comparisons.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.skew import fits_broadcast, lookup_join, salted_join
from footfall.scratch import materialize, releases_steps


@releases_steps
def with_pivots(entries: DataFrame) -> DataFrame:
    """Pair each `node` in a `bucket` with that bucket's `pivot`, excluding the pivot's own row.

    The pivot is the member with the most collisions across all its buckets: among near duplicates, the original.
    """
    sizes = entries.groupBy("bucket").count().filter("count > 1")
    collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    members = materialize(
        lookup_join(entries, sizes, ["bucket"]).select(
            "bucket", "node", collisions.alias("company")
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "node"))["node"].alias("pivot")
    )
    return materialize(
        lookup_join(members, pivots, ["bucket"]).filter("node != pivot").drop("company")
    )


def assign_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `group` column with the `root` of each `node`, falling back to the node itself."""
    joined = lookup_join(members, roots, ["node"], "left")
    return joined.withColumn("group", F.coalesce("root", "node")).drop("root")


def filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of each `bucket` that spans more than one `group`, and add its `largest` group."""
    largest = F.max(F.struct("count", "group"))["group"].alias("largest")
    buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(largest, F.count("*").alias("groups"))
    )
    return lookup_join(members, buckets.filter("groups > 1").drop("groups"), ["bucket"])


def find_cross_group_pairs(
    members: DataFrame, can_link: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the (`node`, `pivot`) pairs that share a `bucket` but not a `group`, and satisfy `can_link`."""
    members = materialize(filter_multi_group_buckets(members))
    minority_members = members.filter("group != largest").select(
        "bucket", F.struct("*").alias("stray")
    )
    member = F.col("stray")
    other = F.col("other")
    endpoints = ("stray.node", "other.node")
    return (
        salted_join(
            members.select("bucket", F.struct("*").alias("other")),
            minority_members,
            ["bucket"],
        )
        .filter(
            ((other["group"] == other["largest"]) | (other["group"] < member["group"]))
            & can_link(member, other)
        )
        .select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("pivot")
        )
        .distinct()
    )


@releases_steps
def connect(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component. Roots have no row of their own.

    `links` has two columns of any orderable type. Only built-in operators are used.
    """
    edges = materialize(orient_edges(links))
    use_broadcast = fits_broadcast(edges)
    while True:
        edges = materialize(contract_edges(edges, use_broadcast))
        if edges.filter("moved").isEmpty():
            return edges.select("node", "root").distinct()


def orient_edges(links: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint (`node`) to its smaller endpoint (`root`)."""
    return links.select(
        F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias("root")
    )


def contract_edges(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Point each node at its grandparent and move its other edges to its parent (Liu and Tarjan, SOSA 2019).

    A node's parent is its smallest neighbour. The edge count never grows, and the edges converge to star graphs.
    """
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    for key in ("node", "root"):
        lookup = parents.toDF(key, f"{key}_parent")
        edges = (
            edges.join(F.broadcast(lookup), key, "left")
            if use_broadcast
            else salted_join(edges, lookup, [key], "left")
        )
    # Null-safe equality keeps the plans of both joins alike, so Spark computes `parents` only once.
    is_tree_edge = F.col("root").eqNullSafe(F.col("node_parent"))
    endpoints = F.when(is_tree_edge, F.col("node")).otherwise(
        F.col("node_parent")
    ), F.coalesce("root_parent", "root")
    moved = ~is_tree_edge | F.isnotnull("root_parent")
    return edges.filter(~endpoints[0].eqNullSafe(endpoints[1])).select(
        F.greatest(*endpoints).alias("node"),
        F.least(*endpoints).alias("root"),
        moved.alias("moved"),
    )
