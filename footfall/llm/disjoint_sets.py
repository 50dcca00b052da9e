"""Connected components using union-find within partitions and edge contraction across partitions."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.groups import contract_edges, orient_edges
from footfall.operators.skew import fits_broadcast
from footfall.scratch import materialize, releases_steps

LINKS_PER_TASK = 500_000


@releases_steps
def union_find(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component. Roots have no row of their own.

    `links` has two integer columns. Each task merges about `LINKS_PER_TASK` edges into a disjoint-set
    forest, regardless of component size. Iteration stops when the forests converge.
    """
    edges = materialize(orient_edges(links))
    use_broadcast = fits_broadcast(edges)
    num_partitions = 1 + edges.count() // LINKS_PER_TASK
    partitioned = edges.repartition(num_partitions)
    while True:
        edges = materialize(
            contract_edges(
                materialize(
                    partitioned.mapInArrow(_merge_sets, "node long, root long")
                ),
                use_broadcast,
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", "root").distinct()
        partitioned = (
            edges.select("node", "root")
            .distinct()
            .repartitionByRange(num_partitions, "root", "node")
        )


def _merge_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while node in parents:
            grandparent = parents.get(parents[node], parents[node])
            parents[node] = grandparent
            node = grandparent
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(find, nodes), pa.int64()),
        }
    )
