"""Uniformly shuffle rows into shards of exact size, using only built-in Spark functions.

Implements Gustedt, "Efficient sampling of random permutations" (2008). A communication matrix gives
the number of rows each partition sends to each shard. It is sampled from the hypergeometric
distribution, so its counts are distributed as in a global random permutation. Each partition is
permuted and split by those counts, the rows are exchanged, and each shard is permuted again.

Partitions here are hash buckets of the key rather than input splits, so the result is unaffected by
file layout or executor loss. Only keys are permuted within partitions. Full rows look up their shard
in the resulting boundaries and are shuffled over the network only once.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.frames import unwrap_rows, with_random_keys
from viewtide.session import checkpoint_rows, get_shuffle_partitions

SHARDS = 8
# Limits the size of the matrix sampled on the driver and of the broadcast shard boundary table.
MAX_CELLS = 1_000_000


def shuffle_into_shards(
    rows: DataFrame, shards: int = SHARDS, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based position in the shard.

    Shard sizes differ by at most one row, with the larger shards first. Every row gets a unique
    slot regardless of its contents. The result is deterministic for the same keys, ``seed`` and
    number of shuffle partitions. With duplicate keys or multiple null keys, the shuffle is still
    uniform and exact, but also depends on the input order.
    """
    if not 1 <= shards <= MAX_CELLS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_CELLS}")
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    num_partitions = min(num_tasks, MAX_CELLS // shards)
    # Permute each shard in random subpartitions ("lane") so that no task has to hold a whole shard.
    num_subpartitions = math.ceil(num_tasks / shards)

    keyed_rows, num_rows = with_random_keys(rows, key, seed)
    keyed_rows = keyed_rows.withColumn(
        "partition", _random_below(num_partitions, "partition")
    )
    partition_sizes = dict(keyed_rows.groupBy("partition").count().collect())
    matrix = sample_communication_matrix(
        [partition_sizes.get(partition, 0) for partition in range(num_partitions)],
        [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)],
        np.random.default_rng(seed % 2**64),
    )
    sharded = _assign_shard(
        keyed_rows.join(
            F.broadcast(checkpoint_rows(_compute_shard_boundaries(keyed_rows, matrix))),
            "partition",
        ),
        shards,
    )
    sharded = sharded.withColumn(
        "lane",
        F.col("shard") * num_subpartitions + _random_below(num_subpartitions, "lane"),
    )

    end_offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    start_offsets = (
        sharded.groupBy("shard", "lane")
        .count()
        .withColumn("start", end_offset - F.col("count"))
    )
    permutation_window = Window.partitionBy("lane").orderBy(
        F.xxhash64(F.lit("slot"), "draw")
    )
    # Use a left join: an inner join would push down a filter on "lane" with the binary search inlined.
    ranked = (
        sharded.repartitionById(shards * num_subpartitions, "lane")
        .withColumn("place", F.row_number().over(permutation_window) - 1)
        .join(F.broadcast(start_offsets.select("lane", "start")), "lane", "left")
    )
    return unwrap_rows(ranked, "shard", (F.col("start") + F.col("place")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def sample_communication_matrix(
    send_counts: Sequence[int], receive_counts: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count for each sender-receiver pair, given the totals on both sides."""
    matrix = np.zeros((len(send_counts), len(receive_counts)), np.int64)
    remaining_capacity = list(receive_counts)
    for sender, num_unassigned in enumerate(send_counts):
        other_capacity = sum(remaining_capacity)
        for receiver in range(len(remaining_capacity)):
            other_capacity -= remaining_capacity[receiver]
            matrix[sender, receiver] = count = sample_hypergeometric(
                remaining_capacity[receiver], other_capacity, num_unassigned, rng
            )
            remaining_capacity[receiver] -= count
            num_unassigned -= count
    return matrix


def sample_hypergeometric(
    num_good: int, num_bad: int, num_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in ``num_draws`` draws without replacement.

    Unlike NumPy's sampler, this supports populations in the billions. It uses inverse transform
    sampling over all values whose probability is non-negligible in double precision.
    """
    lower = max(0, num_draws - num_bad)
    upper = min(num_good, num_draws)
    if lower == upper:
        return lower
    mean = num_draws * num_good / (num_good + num_bad)
    max_deviation = 10 * math.sqrt(mean) + 40
    lower = max(lower, int(mean - max_deviation))
    upper = min(upper, int(mean + max_deviation))
    k = np.arange(lower, upper, dtype=float)
    log_ratios = np.log(
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(
        np.searchsorted(cumulative_weights, rng.random() * cumulative_weights[-1])
    )


def _random_below(bound: int, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "draw"), F.lit(bound)).cast("int")


def _compute_shard_boundaries(keyed_rows: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Sort each partition by random key (``draw``) and return the first key of each shard's range."""
    start_offsets = np.where(matrix > 0, matrix.cumsum(axis=1) - matrix, -1)
    offsets_array = F.from_json(
        F.lit(json.dumps(start_offsets.tolist())), "array<array<bigint>>"
    )
    shard_offsets = (
        keyed_rows.sparkSession.range(1)
        .select(F.posexplode(offsets_array).alias("partition", "starts"))
        .select("partition", F.posexplode("starts").alias("shard", "place"))
    )
    position = F.row_number().over(Window.partitionBy("partition").orderBy("draw")) - 1
    return (
        keyed_rows.select("partition", "draw")
        .repartitionById(len(matrix), "partition")
        .withColumn("place", position)
        .join(F.broadcast(shard_offsets), ["partition", "place"])
        .groupBy("partition")
        .agg(F.sort_array(F.collect_list(F.struct("draw", "shard"))).alias("cuts"))
    )


def _assign_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Assign each row's shard by binary searching ``cuts`` for the last boundary <= its ``draw``."""
    rows = rows.withColumn("cut", F.lit(0))
    for bit in reversed(range((shards - 1).bit_length())):
        next_index = F.col("cut") + (1 << bit)
        should_advance = F.get("cuts", next_index)["draw"] <= F.col("draw")
        rows = rows.withColumn(
            "cut", F.when(should_advance, next_index).otherwise(F.col("cut"))
        )
    return rows.select("row", "draw", F.get("cuts", "cut")["shard"].alias("shard"))
