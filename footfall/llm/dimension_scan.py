"""Batched nearest neighbour search with adaptive dimension sampling (Gao and Long, SIGMOD 2023).

After a random rotation, the first d of D dimensions account for about d / D of any squared distance. A
candidate is pruned as soon as its partial distance significantly exceeds that fraction of the current upper
bound. Vectors are stored in column blocks, so later blocks are read only for the remaining candidates.
"""

from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import find_run_starts

# Tolerance for rounding error in rotated distances, relative to the squared norms of the vectors.
TOLERANCE = 1e-12
QUERIES_PER_STEP = 64


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each entry within its run of equal `groups` values."""
    starts = find_run_starts(groups)
    return np.arange(len(groups)) - np.repeat(
        starts, np.diff(starts, append=len(groups))
    )


@dataclass(frozen=True)
class DimensionScan:
    """Prunes candidates every `block_width` dimensions. A higher `significance` gives fewer false negatives."""

    rotation: np.ndarray
    block_width: int = 16
    significance: float = 2.1

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
        vector_ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's `k` nearest neighbours within its radius, excluding the query itself.

        Returns arrays of query ids, neighbour ids and exact distances.
        """
        # Ties are broken by id, so keep the k + 1 smallest ids per duplicate vector (one may be the query itself).
        duplicate_group = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort([vector_ids, duplicate_group])
        order = order[rank_within_groups(duplicate_group[order]) <= k]
        vector_ids = vector_ids[order]
        vectors = vectors[order]
        blocks = self.column_blocks(vectors)
        max_squared_norm = np.square(vectors).sum(axis=1).max()
        results = []

        for start in range(0, len(queries), QUERIES_PER_STEP):
            batch = slice(start, start + QUERIES_PER_STEP)
            atol = TOLERANCE * (
                np.square(queries[batch]).sum(axis=1) + max_squared_norm
            )
            q_idx, v_idx = self.survivors(
                self.column_blocks(queries[batch]),
                blocks,
                radii[batch] ** 2,
                atol,
                k + 1,
            )
            pair_query_ids = query_ids[batch][q_idx]
            neighbour_ids = vector_ids[v_idx]
            distances = np.sqrt(
                np.square(queries[batch][q_idx] - vectors[v_idx]).sum(axis=1)
            )
            order = np.lexsort([neighbour_ids, distances, q_idx])
            order = order[(pair_query_ids != neighbour_ids)[order]]
            order = order[rank_within_groups(q_idx[order]) < k]
            results.append(
                (pair_query_ids[order], neighbour_ids[order], distances[order])
            )
        return tuple(map(np.concatenate, zip(*results)))

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        starts = range(0, len(self.rotation), self.block_width)
        return [
            vectors @ self.rotation[:, start : start + self.block_width]
            for start in starts
        ]

    def survivors(
        self,
        queries: list[np.ndarray],
        vectors: list[np.ndarray],
        bounds: np.ndarray,
        atol: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) indices left after pruning against the squared distances in `bounds`."""
        partial_distances = squared_distances(queries[0], vectors[0])
        if k < partial_distances.shape[1]:
            # Any `k` vectors give an upper bound; those with the smallest partial distances tend to give the tightest.
            top_k = np.argpartition(partial_distances, k, axis=1)[:, :k]
            full_distances = sum(
                np.square(q[:, None] - v[top_k]).sum(axis=2)
                for q, v in zip(queries, vectors)
            )
            bounds = np.minimum(bounds, full_distances.max(axis=1))

        def get_thresholds(num_blocks: int) -> np.ndarray:
            num_dims = num_blocks * self.block_width
            return (
                bounds
                * min(
                    1,
                    num_dims
                    / len(self.rotation)
                    * (1 + self.significance / num_dims**0.5) ** 2,
                )
                + atol
            )

        q_idx, v_idx = np.nonzero(partial_distances <= get_thresholds(1)[:, None])
        partial_distances = partial_distances[q_idx, v_idx]
        for block in range(1, len(vectors)):
            differences = queries[block].take(q_idx, axis=0) - vectors[block].take(
                v_idx, axis=0
            )
            partial_distances += np.einsum("pd,pd->p", differences, differences)
            passed = np.flatnonzero(
                partial_distances <= get_thresholds(block + 1)[q_idx]
            )
            q_idx = q_idx[passed]
            v_idx = v_idx[passed]
            partial_distances = partial_distances[passed]
        return q_idx, v_idx
