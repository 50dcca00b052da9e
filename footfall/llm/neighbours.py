"""Approximate nearest neighbours by Euclidean distance, using an inverted file (IVF) index and adaptive dimension scans.

Vectors that are null, all zero, or contain a null or non-finite component are excluded as both queries and
candidates. So are rows with a null key and vectors whose dimension differs from the most common one.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import to_list_array
from footfall.llm.batches import add_arrow_columns
from footfall.llm.dimension_scan import DimensionScan, squared_distances
from footfall.operators.skew import top_n_per_key
from footfall.scratch import materialize, releases_steps

# Inverted lists and their queries are split into shards of about this many rows, regardless of list size.
ROWS_PER_SHARD = 4096
MATMUL_BATCH_ROWS = 1024
SAMPLED_ROWS_PER_LIST = 16
CLUSTERING_ITERATIONS = 8
TRIAL_QUERIES = 256
SEARCH_RESULT_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """IVF index of all valid rows (`id`, `vector`, `list_no`), with the list `centroids` and a held-out `sample`."""

    entries: DataFrame
    centroids: np.ndarray
    sample: np.ndarray
    scan: DimensionScan

    def probes_for(self, recall: float, k: int) -> int:
        """Return the number of lists to probe to reach the target `recall` at `k` on the held-out sample.

        Neighbours in the full dataset are closer than those in a sample, so the estimate is conservative.
        """
        assignments = _find_nearest_lists(self.sample, self.centroids, 1)[:, 0]
        required_ranks = [0]
        for row, query in enumerate(self.sample[:TRIAL_QUERIES]):
            neighbours = np.argsort(
                np.einsum("nd,nd->n", self.sample, self.sample - 2 * query)
            )[: k + 1]
            list_ranks = np.argsort(
                _find_nearest_lists(query[None], self.centroids, len(self.centroids))[0]
            )
            required_ranks.extend(
                list_ranks[assignments[neighbours[neighbours != row]]]
            )
        return 1 + int(np.quantile(required_ranks, recall, method="higher"))


def build_index(
    rows: DataFrame,
    max_sample: int = 30_000,
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Fit k-means centroids on the driver using at most `max_sample` rows, and assign each row to its nearest list.

    The number of lists is about the square root of the row count, provided the sample is large enough.
    """
    valid_rows = _filter_valid_vectors(rows, key, vector)
    dim_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
    dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_rows = valid_rows.filter(F.size("vector") == dim)
    # Prefilter to about twice the sample size, so that each task does not return a full sample.
    sample_hash = F.pmod(F.xxhash64("id"), F.lit(1 << 53))
    prefiltered = valid_rows.filter(
        sample_hash < min(1, 2 * max_sample / max(count, 1)) * (1 << 53)
    )
    sample = _to_matrix(
        prefiltered.orderBy(sample_hash, "vector")
        .limit(max_sample)
        .toArrow()["vector"],
        dim,
    )
    # Training rows fit the centroids unusually well, so estimate recall on held-out rows.
    train, held_out = sample[0::2], sample[1::2]
    centroids = _fit_kmeans(
        train, min(math.isqrt(count), len(train) // SAMPLED_ROWS_PER_LIST)
    )
    entries = materialize(
        _assign_lists(valid_rows, centroids, 1).select(
            "id", "vector", F.col("lists")[0].alias("list_no")
        )
    )
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim))).Q
    return VectorIndex(entries, centroids, held_out, DimensionScan(rotation))


@releases_steps
def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.99,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours (all rows if fewer): `query_id`, `rank`, `key`, `score`.

    `score` is the exact distance in double precision, with ties broken by the smaller key. A query never
    matches its own key, duplicate rows count once, and other columns are ignored. The nearest list is
    scanned first, and its results set the search radius for as many further lists as `recall` requires.
    Queries that still have fewer than `k` results fall back to scanning all remaining lists.
    """
    queries = _filter_valid_vectors(queries, key, vector).filter(
        F.size("vector") == index.centroids.shape[1]
    )
    queries = materialize(queries.distinct().withColumnRenamed("id", "query_id"))
    n_probes = index.probes_for(recall, k)
    n_lists = len(index.centroids)

    top_k = _select_top_k(
        _scan(index, queries.withColumn("radius", F.lit(math.inf)), range(1), k), k
    )
    for probe_ranks, needs_scan in (
        (range(1, n_probes), F.lit(True)),
        (range(n_probes, n_lists), F.isnull("radius")),
    ):
        radii = top_k.filter(F.col("rank_no") == k).select(
            "query_id", F.col("score").alias("radius")
        )
        pending = (
            queries.join(radii, "query_id", "left")
            .filter(needs_scan)
            .fillna({"radius": math.inf})
        )
        if probe_ranks and not pending.isEmpty():
            top_k = _select_top_k(
                top_k.drop("rank_no").union(
                    _scan(index, materialize(pending), probe_ranks, k)
                ),
                k,
            )
    return top_k.select(
        "query_id", F.col("rank_no").alias("rank"), F.col("id").alias(key), "score"
    )


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    typed = rows.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return typed.filter(
        F.isnotnull("id")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _scan(
    index: VectorIndex, queries: DataFrame, probe_ranks: range, k: int
) -> DataFrame:
    """Rank the inverted lists by centroid distance for each query, and scan those at `probe_ranks`."""
    scan, dim = index.scan, index.centroids.shape[1]
    probed_list = F.explode(
        F.slice("lists", probe_ranks.start + 1, len(probe_ranks))
    ).alias("list_no")
    probes = materialize(
        _assign_lists(queries, index.centroids, probe_ranks.stop)
    ).select(*queries.columns, probed_list)

    def count_shards(rows: DataFrame, count_col: str) -> DataFrame:
        return rows.groupBy("list_no").agg(
            F.ceil(F.count("*") / ROWS_PER_SHARD).alias(count_col)
        )

    def assign_shard(count_col: str, id_col: str) -> Column:
        return F.pmod(F.xxhash64(F.lit("shard"), id_col), count_col)

    def explode_shards(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    grid = F.broadcast(
        materialize(
            count_shards(probes, "across").join(
                count_shards(index.entries, "down"), "list_no"
            )
        )
    )
    query_shards = probes.join(grid, "list_no").withColumns(
        {"across": assign_shard("across", "query_id"), "down": explode_shards("down")}
    )
    entry_shards = index.entries.join(grid, "list_no").withColumns(
        {"across": explode_shards("across"), "down": assign_shard("down", "id")}
    )

    def search_shard(query_table: pa.Table, entry_table: pa.Table) -> pa.Table:
        matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(query_table) and len(entry_table):
            query_ids = query_table["query_id"].to_numpy()
            radii = query_table["radius"].to_numpy()
            ids = entry_table["id"].to_numpy()
            query_vectors = _to_matrix(query_table["vector"], dim)
            vectors = _to_matrix(entry_table["vector"], dim)
            ids, unique_indices = np.unique(ids, return_index=True)
            matches = scan.nearest(
                query_ids, query_vectors, radii, ids, vectors[unique_indices], k
            )
        return pa.table(list(matches), names=["query_id", "id", "score"])

    shard_keys = ["list_no", "across", "down"]
    return (
        query_shards.groupBy(*shard_keys)
        .cogroup(entry_shards.groupBy(*shard_keys))
        .applyInArrow(search_shard, SEARCH_RESULT_SCHEMA)
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    return materialize(top_n_per_key(matches, ["query_id"], ["score", "id"], k))


def _assign_lists(rows: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    def assign_batch(vectors: pa.Array) -> list[pa.Array]:
        nearest = _find_nearest_lists(
            _to_matrix(vectors, centroids.shape[1]), centroids, count
        )
        return [to_list_array(nearest.astype(np.int32).ravel(), [count] * len(nearest))]

    return add_arrow_columns(rows, [F.col("vector")], assign_batch, "lists array<int>")


def _find_nearest_lists(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = np.empty((len(vectors), count), np.int64)
    for start in range(0, len(vectors), MATMUL_BATCH_ROWS):
        distances = squared_distances(
            vectors[start : start + MATMUL_BATCH_ROWS], centroids
        )
        order = (
            distances.argmin(axis=1, keepdims=True)
            if count == 1
            else distances.argsort(axis=1, kind="stable")
        )
        nearest[start : start + MATMUL_BATCH_ROWS] = order[:, :count]
    return nearest


def _fit_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return at least one and at most `n_clusters` distinct centroids. Assumes the sample is in random order."""
    centroids = (
        np.unique(sample[:n_clusters], axis=0)
        if n_clusters
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(CLUSTERING_ITERATIONS if n_clusters else 0):
        labels = np.unique(
            _find_nearest_lists(sample, centroids, 1)[:, 0], return_inverse=True
        )[1]
        centroids = (
            np.column_stack([np.bincount(labels, values) for values in sample.T])
            / np.bincount(labels)[:, None]
        )
    return centroids


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dim)
