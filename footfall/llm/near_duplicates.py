"""Clusters near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute each document's shingle set digest and SuperMinHash bands in a single pass.
2. Deduplicate identical sets into one node, so exact copies add no further work.
3. Verify the members of each LSH bucket against its pivot, and cluster the matches with union-find.
4. For buckets that still span several groups (e.g. when members only share a passage), use an exact prefix
   filter to find the few remaining candidate pairs. These are verified too, so bucket size is never capped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from footfall.llm import groups, minhash
from footfall.llm.arrays import to_list_array
from footfall.llm.batches import add_arrow_columns
from footfall.llm.columns import to_utf8_bytes
from footfall.llm.disjoint_sets import union_find
from footfall.operators.skew import broadcast_if_small, lookup_join, salted_join
from footfall.scratch import materialize, releases_steps


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of `words`-word shingles have a Jaccard similarity of at least `percent`.

    A pair with similarity s shares no band with probability of about (1 - s ** band_size) ** bands. With the
    defaults, this false negative rate is 5 in a million at the threshold and drops steeply above it.
    """

    words: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4

    def is_met(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Check whether two sets of these sizes with `overlap` common shingles meet the similarity threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            left_size + right_size
        )


@releases_steps
def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer `key`, `n_shingles`, `component_id` and `kept` flag for each row.

    `component_id` is the smallest key in the connected component, and `kept` marks the row with that key.
    Null or wordless texts have no shingles and never match; long texts are not truncated. Rows with a
    duplicate key each get a result and never cause one another to be dropped. Rows with a null key never
    match, have a null component and are kept. Other columns are ignored.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("id"), to_utf8_bytes(text).alias("text")
    )
    sketches = materialize(_compute_minhash_sketches(texts, similarity))
    is_eligible = (F.col("n_shingles") > 0) & F.isnotnull("id")
    nodes = materialize(
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
    )
    roots = _cluster_near_duplicates(
        nodes.select("node", F.explode("bands").alias("bucket")), texts, similarity
    )
    duplicates = groups.assign_groups(nodes.drop("bands"), roots).filter(
        "copies > 1 OR group != node"
    )
    component = F.coalesce(F.when(is_eligible, F.col("group")), "id")
    return lookup_join(
        sketches.drop("bands"), duplicates.select("digest", "group"), ["digest"], "left"
    ).select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


@releases_steps
def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    duplicate_keys = broadcast_if_small(
        find_near_duplicates(docs, similarity, key, text).filter("NOT kept").select(key)
    )
    return docs.join(duplicate_keys, docs[key] == duplicate_keys[key], "left_anti")


def _compute_minhash_sketches(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def sketch_batch(column: pa.Array) -> list[pa.Array]:
        sets = [
            minhash.hash_shingles(text, similarity.words) for text in column.to_pylist()
        ]
        bands = minhash.hash_bands(
            minhash.signatures(sets, similarity.bands * similarity.band_size),
            similarity.bands,
        )
        return [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxh3_128_digest, sets), pa.binary()),
            to_list_array(bands.view(np.int64).ravel(), [similarity.bands] * len(sets)),
        ]

    return add_arrow_columns(
        texts,
        [F.col("text")],
        sketch_batch,
        "n_shingles long, digest binary, bands array<long>",
        keep=["id"],
    )


def _compute_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    def shingle_batch(column: pa.Array) -> list[pa.Array]:
        sets = [
            minhash.hash_shingles(text, shingle_size) for text in column.to_pylist()
        ]
        sizes = [len(shingles) for shingles in sets]
        return [
            pa.array(sizes, pa.int64()),
            to_list_array(np.concatenate(sets).view(np.int64), sizes),
        ]

    return add_arrow_columns(
        texts,
        [F.col("text")],
        shingle_batch,
        "size long, shingles array<long>",
        keep=["node"],
    )


@releases_steps
def _cluster_near_duplicates(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a node with a smaller id."""
    members = groups.with_pivots(entries)
    pairs = materialize(members.select("node", "pivot").distinct())
    candidates = broadcast_if_small(
        pairs.select(F.explode(F.array("node", "pivot")).alias("node")).distinct()
    )
    candidate_texts = (
        texts.toDF("node", "text").join(candidates, "node", "left_semi").distinct()
    )
    sets = materialize(_compute_shingle_sets(candidate_texts, similarity.words))
    roots = union_find(_verified(pairs, sets, similarity))

    unresolved = (
        groups.filter_multi_group_buckets(groups.assign_groups(members, roots))
        .select("node", "group")
        .distinct()
    )
    cross_group_pairs = materialize(
        _prefix_filter_pairs(
            sets.join(broadcast_if_small(unresolved), "node"), similarity
        )
    )
    if cross_group_pairs.isEmpty():
        return roots
    return union_find(roots.union(_verified(cross_group_pairs, sets, similarity)))


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold."""
    joined = salted_join(
        pairs, sets.toDF("pivot", "pivot_size", "pivot_shingles"), ["pivot"]
    ).join(sets, "node")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles"))
    return joined.filter(
        similarity.is_met(overlap, F.col("size"), F.col("pivot_size"))
    ).select("node", "pivot")


def _prefix_filter_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all cross-group pairs that could meet the similarity threshold (after Xiao et al., WWW 2008).

    The overlap of two sets is limited to their rarest common shingle plus the more frequent ones; `reach`
    holds this upper bound. Shingles found in only one group cannot contribute to any pair and are excluded.
    """
    occurrences = sets.select(
        "node", "group", "size", F.explode("shingles").alias("bucket")
    )
    is_cross_group = (F.min("group") < F.max("group")).alias("crosses")
    cross_group_shingles = (
        occurrences.groupBy("bucket")
        .agg(F.count("*").alias("uses"), F.min("size").alias("least"), is_cross_group)
        .filter("crosses")
        .drop("crosses")
    )
    size = F.col("size")
    max_overlap = F.col("reach").cast("long")
    prefixes = materialize(
        lookup_join(occurrences, cross_group_shingles, ["bucket"])
        .withColumn(
            "reach",
            F.row_number().over(
                Window.partitionBy("node").orderBy(F.desc("uses"), "bucket")
            ),
        )
        .filter(
            (100 * max_overlap >= similarity.percent * size)
            & similarity.is_met(max_overlap, size, F.col("least"))
        )
        .select("bucket", "node", "group", "size", "reach")
    )
    return groups.find_cross_group_pairs(
        prefixes,
        lambda a, b: similarity.is_met(F.least(a.reach, b.reach), a.size, b.size),
    )
