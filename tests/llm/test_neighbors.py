"""Test nearest-neighbor search against a brute-force inner product search."""

import math

import numpy as np
import pytest

from tests.llm.corpora import make_dataframe, records
from tests.support import collect_sorted_rows
from viewtide.llm import jobs
from viewtide.llm.neighbors import VectorIndex


def brute_force_neighbors(
    vectors: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    neighbors, vectors = [], vectors.astype(float)
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        nearest = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        neighbors += [
            (query_id, rank, n, float(scores[n])) for rank, n in enumerate(nearest, 1)
        ]
    return neighbors


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def table(spark, vectors, ids=None):
    rows = zip(ids or range(len(vectors)), vectors)
    return make_dataframe(
        spark, [{"vec_id": n, "embedding": vector} for n, vector in rows], "embeddings"
    )


def make_clustered_vectors(unit: bool) -> np.ndarray:
    """Generate low-dimensional clusters, where triangle-inequality pruning is effective.

    One third of the vectors are identical.
    """
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(12, 6))
    vectors = centers[rng.integers(12, size=3_000)] + rng.normal(size=(3_000, 6)) / 3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) if unit else 1
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("unit", [True, False])
def test_factor_one_is_exact_and_tuned_factor_meets_recall_target(spark, unit):
    vectors = make_clustered_vectors(unit)
    df = table(spark, list(vectors))
    index = VectorIndex(df, shard_bytes=20_000)
    queries = df.filter("vec_id % 10 = 0")
    expected = brute_force_neighbors(vectors, 10, 20)
    assert collect_sorted_rows(index.search(queries)) == expected
    assert (
        recall(
            collect_sorted_rows(index.search(queries, factor=index.tune(queries))),
            expected,
        )
        >= 0.9
    )


def test_large_factor_reduces_recall(spark):
    df = table(spark, list(make_clustered_vectors(unit=True)))
    recalls = VectorIndex(df, shard_bytes=20_000).recalls(df, factors=[1, 2, 50])
    assert 1 == recalls[1] >= recalls[2] > recalls[50]


def test_job_meets_recall_target_on_sample_data(spark, samples):
    corpus_dir = str(samples / "sf0.1")
    rows = records(jobs.read_corpus(spark, corpus_dir, "embeddings").orderBy("vec_id"))
    expected = brute_force_neighbors(
        np.array([row["embedding"] for row in rows]), 20, 20
    )
    actual = collect_sorted_rows(jobs.find_neighbors(spark, corpus_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_ignores_invalid_vectors(spark):
    edge_cases = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1], [5, 5]]
    vectors = [[1, 2], [2], [2], [0, 1, 9], [-1, 0], *edge_cases]
    df = table(spark, vectors, [0, 2, 2, 1, 3, 4, 5, 6, 7, 8, 9, None])
    actual = VectorIndex(df).search(df.filter("vec_id = 0 OR vec_id > 3"), factor=8)
    assert collect_sorted_rows(actual) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
