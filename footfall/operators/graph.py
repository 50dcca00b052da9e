"""Iterative graph algorithms on a table of edges from `source` to `target`.

Each iteration joins the edges to one value per node, or only to the frontier. High-degree nodes are salted,
and intermediate results are materialized to truncate the lineage.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import HotKeys, measured_join, salted_join, with_share
from footfall.scratch import cached, checkpoint, materialize, releases_steps

ITERATIONS_PER_CHECKPOINT = 5

# Iterations use one task per core, unless the number of edges per task would fall outside these bounds.
MIN_EDGES_PER_TASK = 10_000
MAX_EDGES_PER_TASK = 2_000_000


@releases_steps
def propagate(
    edges: DataFrame, constant: DataFrame, start: DataFrame, iterations: int
) -> DataFrame:
    """Iterate a linear system from `start`. Both `start` and `constant` hold a `value` for a subset of nodes.

    Each iteration sets a `node` to its constant plus the sum of `weight` times source value over its incoming edges.
    """
    contribution_cols = [
        F.col("target").alias("node"),
        (F.col("value") * F.col("weight")).alias("value"),
    ]
    values = start
    with _cache_edges(edges) as join_edges:
        for iteration in range(1, iterations + 1):
            contributions = (
                join_edges(values).select(*contribution_cols).unionByName(constant)
            )
            values = contributions.groupBy("node").agg(F.sum("value").alias("value"))
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                values = checkpoint(values)
        return materialize(values, edges.sparkSession)


@releases_steps
def page_rank(
    edges: DataFrame, unused_id: str | int, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over edges with a `weight`.

    Dangling nodes distribute their score uniformly, so each score is the sum of incoming contributions
    and a base score shared by all nodes. A virtual node with ID `unused_id` holds the base score, which
    avoids a separate action to sum the dangling nodes' scores in every iteration.
    """
    normalized_edges = materialize(
        with_share(materialize(edges), ["source"], "weight", "share")
    )
    damped_weight = (damping * F.col("share")).alias("weight")
    nodes = materialize(
        normalized_edges.select(F.col("target").alias("node"), damped_weight)
        .unionByName(
            normalized_edges.select(F.col("source").alias("node")),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(
            F.zeroifnull(F.sum("weight")).alias("weight"),
            F.every(F.isnotnull("weight")).alias("is_dead_end"),
        )
    )
    num_nodes, num_dangling = nodes.select(
        F.count("*"), F.count_if("is_dead_end")
    ).first()
    if num_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    virtual_node = F.lit(unused_id)
    one_row = edges.sparkSession.range(1, numPartitions=1)
    all_edges = (
        normalized_edges.select("source", "target", damped_weight)
        .union(nodes.select(virtual_node, "node", "weight"))
        .union(
            nodes.filter("is_dead_end").select(
                "node", virtual_node, F.lit(damping / num_nodes)
            )
        )
        .union(
            one_row.select(
                virtual_node, virtual_node, F.lit(damping * num_dangling / num_nodes)
            )
        )
    )

    def make_base_row(value: float) -> DataFrame:
        return one_row.select(virtual_node.alias("node"), F.lit(value).alias("value"))

    values = propagate(
        all_edges,
        make_base_row((1 - damping) / num_nodes),
        make_base_row(1 / num_nodes),
        iterations,
    )
    base_score = values.filter(F.col("node") == virtual_node).first().value
    return values.filter(F.col("node") != virtual_node).select(
        "node", (F.col("value") + base_score).alias("score")
    )


@releases_steps
def hop_distances(edges: DataFrame, start: str | int) -> DataFrame:
    """Compute the `depth` of each `node`: its minimum hop count from `start`, or null if it is unreachable.

    This breadth-first search joins only the frontier to the edges. Every few levels, it prunes the edges
    into visited nodes.
    """
    edges = materialize(edges.select("source", "target"))
    nodes = materialize(
        edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    )
    frontier = newly_visited = nodes.filter(F.col("node") == start).withColumn(
        "depth", F.lit(0)
    )
    visited = newly_visited.limit(0)
    for depth in count(1):
        targets = measured_join(
            edges, frontier.select(F.col("node").alias("source")), ["source"]
        ).select("target")
        unvisited = (
            targets.toDF("node").distinct().join(newly_visited, "node", "left_anti")
        )
        frontier = materialize(unvisited.withColumn("depth", F.lit(depth)))
        if frontier.isEmpty():
            return nodes.join(visited.union(newly_visited), "node", "left")
        newly_visited = newly_visited.union(frontier)
        if depth % ITERATIONS_PER_CHECKPOINT == 0:
            newly_visited = materialize(newly_visited)
            edges = materialize(
                edges.join(
                    newly_visited.withColumnRenamed("node", "target"),
                    "target",
                    "left_anti",
                )
            )
            visited = visited.union(newly_visited)
            newly_visited = newly_visited.limit(0)


@releases_steps
def components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with the minimum node ID (`component`) and `size` of its connected component.

    Uses randomised contraction (Boegeholz et al., ICDE 2020): every node merges into the neighbour
    with the lowest hash. The graph shrinks by a constant factor per iteration, even if it is one long chain.
    """
    root_mappings: list[DataFrame] = []
    edges = checkpoint(edges.select("source", "target"))
    while not root_mappings or not edges.isEmpty():
        hashes = [
            F.xxhash64(F.lit(len(root_mappings)), endpoint)
            for endpoint in ("source", "target")
        ]
        min_hash_node = F.when(hashes[0] < hashes[1], F.col("source")).otherwise(
            F.col("target")
        )
        # A checkpoint would retain Spark's size estimate, which the two joins below cube in every iteration.
        root_mapping = materialize(
            edges.withColumn("node", F.explode(F.array("source", "target")))
            .groupBy("node")
            .agg(F.min_by(min_hash_node, F.least(*hashes)).alias("root"))
        )
        root_mappings.append(root_mapping)
        edges = checkpoint(
            _relabel_nodes(
                _relabel_nodes(edges, "source", root_mapping), "target", root_mapping
            )
            .filter(F.col("source") != F.col("target"))
            .select(
                F.least("source", "target").alias("source"),
                F.greatest("source", "target").alias("target"),
            )
            .distinct()
        )

    roots = root_mappings.pop()
    while root_mappings:
        roots = _relabel_nodes(root_mappings.pop(), "root", roots)
        if len(root_mappings) % ITERATIONS_PER_CHECKPOINT == 0:
            roots = materialize(roots)
    summary = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, summary, ["root"]).drop("root")


def _relabel_nodes(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots. Adaptive execution handles skew from high-degree nodes."""
    root_mapping = roots.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    return (
        rows.join(root_mapping, column, "left")
        .withColumn(column, F.coalesce("_root", column))
        .drop("_root")
    )


@contextmanager
def _cache_edges(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache edges partitioned by source, and yield a function that joins them to per-`node` values.

    The joins run in a separate session whose shuffle partition count matches the cached edges, so the
    values stay co-partitioned between iterations. Adaptive execution is disabled because it would replan
    the rest of the loop after every iteration, with no benefit once the hot keys are salted.
    """
    spark = edges.sparkSession.newSession()
    edges = materialize(edges, spark)
    size = edges.count()
    tasks = max(
        min(spark.sparkContext.defaultParallelism, size // MIN_EDGES_PER_TASK),
        1 + size // MAX_EDGES_PER_TASK,
    )
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    hot_keys = HotKeys(edges, ["source"])
    with cached(
        hot_keys.scatter(edges).repartition(*hot_keys.salted_keys)
    ) as cached_edges:
        yield lambda df: hot_keys.join(
            cached_edges, df.withColumnRenamed("node", "source").hint("shuffle_hash")
        )
