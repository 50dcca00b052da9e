import math

import numpy as np
import pytest

from footfall.llm import neighbours
from footfall.llm.dimension_scan import DimensionScan
from footfall.llm.neighbours import build_index, search
from tests.compare import assert_same_rows, rows
from tests.llm import corpus
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int = 10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def run_index_search(
    spark, vectors: np.ndarray, query_stride: int, **search_kwargs
) -> list[tuple]:
    embeddings = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    return rows(
        search(
            build_index(embeddings, 1500),
            embeddings.filter(f"vec_id % {query_stride} = 0"),
            **search_kwargs,
        )
    )


@pytest.mark.parametrize("spread", [0, 3])
def test_recall_and_exact_distances_with_and_without_clusters(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = (
        rng.normal(size=(4000, 70))
        + spread * rng.normal(size=(30, 70))[rng.integers(30, size=4000)]
    )
    actual = run_index_search(spark, vectors, 40)
    assert recall(actual, brute_force_knn(vectors, range(0, 4000, 40))) >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual]
    )


def test_sharded_inverted_list_with_duplicate_vectors_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_SHARD", 25)
    # With every inverted list probed, tie-breaking must match brute-force search exactly.
    monkeypatch.setattr(
        neighbours.VectorIndex, "probes_for", lambda index, *_: len(index.centroids)
    )
    vectors = np.random.default_rng(0).integers(1, 4, size=(300, 3)).astype(float)
    vectors[::3] = 9
    assert_same_rows(
        run_index_search(spark, vectors, 2, k=3),
        brute_force_knn(vectors, range(0, 300, 2), 3),
    )


def test_search_probes_until_it_has_enough_candidates(spark):
    vectors = np.random.default_rng(0).normal(size=(200, 4))
    assert_same_rows(
        run_index_search(spark, vectors, 100, k=500, recall=0),
        brute_force_knn(vectors, range(0, 200, 100), 500),
    )


def test_search_ignores_invalid_rows_duplicates_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 1, 1],
    ]
    input_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [4, 4]),
        (3, [1, 1]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 4),
    ]
    embeddings = corpus.with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, input_rows)
    )
    actual = rows(search(build_index(embeddings), embeddings))
    assert [row[:3] for row in actual] == [
        (1, 1, 3),
        (1, 2, 2),
        (2, 1, 3),
        (2, 2, 1),
        (3, 1, 1),
        (3, 2, 2),
    ]


def test_scan_prunes_distant_vectors_before_reading_remaining_blocks():
    vectors = np.random.default_rng(0).normal(size=(1000, 64))
    scan = DimensionScan(np.eye(64))
    first_block, *remaining_blocks = scan.column_blocks(vectors)
    blocks = [first_block, *[block[:1] for block in remaining_blocks]]
    candidates = scan.survivors(
        scan.column_blocks(vectors[:1] + 0.01), blocks, np.ones(1), np.zeros(1), 1000
    )
    assert [indices.tolist() for indices in candidates] == [[0], [0]]
