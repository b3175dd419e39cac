"""Test sharding for exact shard sizes, lossless round trips and a uniform shuffle."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_dataframe
from tests.support import assert_same_rows, collect_sorted_rows
from viewtide.llm import sharding


def expected_shard_slots(n_rows: int, n_shards: int) -> list[tuple[int, int]]:
    return sorted((index % n_shards, index // n_shards) for index in range(n_rows))


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(1_003, 8), (5, 8), (200, 1), (500, 3), (90, 37), (5_000, 1_024)],
)
def test_shards_are_balanced_and_slots_are_contiguous(spark, rows, shards):
    sharded = sharding.shuffle_into_shards(
        spark.range(rows), shards, key="id"
    ).toArrow()
    assert collect_sorted_rows(sharded, "shard", "slot") == expected_shard_slots(
        rows, shards
    )
    assert sorted(sharded["id"].to_pylist()) == list(range(rows))


def test_round_trip_preserves_null_and_duplicate_rows(spark, tmp_path):
    rows = documents(EDGE_CASE_TEXTS) + documents(["same"] * 40, [7] * 25 + [None] * 15)
    docs = make_dataframe(spark, rows)
    sharding.write_shards(
        sharding.shuffle_into_shards(docs), path := str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(path)
    assert collect_sorted_rows(written_df, "shard", "slot") == expected_shard_slots(
        len(rows), 8
    )
    assert_same_rows(written_df.select(*docs.columns), docs)


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(df, seed: int) -> np.ndarray:
        sharded = sharding.shuffle_into_shards(df, 2, seed, key="id")
        return np.array(
            [row[2] for row in collect_sorted_rows(sharded, "shard", "slot", "id")]
        )

    df = spark.range(4_000)
    baseline = get_shuffled_ids(df, 1)
    assert (
        get_shuffled_ids(df.repartition(5).sortWithinPartitions(F.desc("id")), 1)
        == baseline
    ).all()
    for other_order in (
        np.arange(4_000),
        get_shuffled_ids(df, 2),
        np.roll(baseline, 1),
    ):
        assert abs(np.corrcoef(baseline, other_order)[0, 1]) < 0.06


def test_communication_matrix_matches_global_permutation_distribution():
    send_counts = [3, 0, 2, 1]
    receive_counts = [2, 4]
    trials = 6_000
    rng = np.random.default_rng(0)
    matrix_counts = Counter(
        tuple(
            sharding.sample_communication_matrix(send_counts, receive_counts, rng).flat
        )
        for _ in range(trials)
    )
    for cells, count in matrix_counts.items():
        matrix = np.reshape(cells, (4, 2))
        assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
            send_counts,
            receive_counts,
        )
        probability = math.prod(map(math.comb, send_counts, cells[::2])) / math.comb(
            6, 2
        )
        assert count / trials == pytest.approx(probability, abs=0.02)
    assert len(matrix_counts) == 5


def test_hypergeometric_sampling_supports_large_populations():
    rng = np.random.default_rng(0)
    draws = [
        sharding.sample_hypergeometric(10**10, 3 * 10**10, 10**6, rng)
        for _ in range(1_000)
    ]
    assert np.mean(draws) == pytest.approx(250_000, abs=50)
    assert np.std(draws) == pytest.approx(math.sqrt(10**6 * 3 / 16), rel=0.1)
