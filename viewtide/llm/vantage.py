"""Vantage-point trees, used both to partition points into shards and to search within a shard."""

import math
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points per leaf and approximate maximum size of the sample used to build the routing tree.
# Every point is assigned to a shard; the sample only affects which one.
SAMPLE_PER_LEAF = 64
SAMPLE_BYTES = 64 << 20
# Shards are not made smaller than this just to increase parallelism.
SMALL_SHARD_ROWS = 2_000

Distance = Callable[[np.ndarray, np.ndarray], np.ndarray]
ShardSearch = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.RecordBatch]]


class _Fork(NamedTuple):
    vantage: np.ndarray
    radius: float
    inner: "_Fork | range"
    outer: "_Fork | range"


class VantagePointTree:
    """A tree that recursively partitions points by their distance to a vantage point.

    ``leaves`` holds the point indices of each leaf. Points that cannot be separated by distance are
    split across several leaves of one terminal node, so that no leaf exceeds ``leaf_size``.
    ``fan`` multiplies the number of leaves per terminal node.
    """

    def __init__(
        self, points: np.ndarray, distance_fn: Distance, leaf_size: int, fan: int = 1
    ):
        self.leaves: list[np.ndarray] = []
        self._distance, self._fan = distance_fn, fan
        shuffled = np.random.default_rng(0).permutation(len(points))
        self._root = self._grow(points, shuffled, leaf_size)

    def homes(self, points: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Assign each point to one leaf, using its salt to pick among a terminal node's leaves."""
        home_leaves = np.zeros(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, range):
                home_leaves[rows] = node.start + salts[rows] % len(node)
            elif len(rows):
                is_inside = self._distance(points[rows], node.vantage) <= node.radius
                stack += [(node.inner, rows[is_inside]), (node.outer, rows[~is_inside])]
        return home_leaves

    def walk(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf with the indices of the queries that may have a neighbor in it.

        ``reach`` is the search radius of each query and may be reduced during traversal. By the
        triangle inequality, a query at distance d from a vantage point is at least
        ``|d - radius|`` from every point on the other side of the split.
        """
        stack = [(self._root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, rows, lower_bound = stack.pop()
            in_range = lower_bound <= reach[rows]
            rows, lower_bound = rows[in_range], lower_bound[in_range]
            if not len(rows):
                continue
            if isinstance(node, range):
                yield from ((leaf, rows) for leaf in node)
            else:
                signed_distance = (
                    self._distance(queries[rows], node.vantage) - node.radius
                )
                stack.append(
                    (node.outer, rows, np.maximum(lower_bound, -signed_distance))
                )
                stack.append(
                    (node.inner, rows, np.maximum(lower_bound, signed_distance))
                )

    def _grow(
        self, points: np.ndarray, rows: np.ndarray, leaf_size: int
    ) -> _Fork | range:
        if len(rows) > leaf_size:
            vantage_point = points[rows[len(rows) // 2]].copy()
            distances = self._distance(points[rows], vantage_point)
            if (radius := _choose_split_radius(distances)) is not None:
                inner = self._grow(points, rows[distances <= radius], leaf_size)
                outer = self._grow(points, rows[distances > radius], leaf_size)
                return _Fork(vantage_point, radius, inner, outer)
        first_leaf = len(self.leaves)
        self.leaves += np.array_split(
            rows, self._fan * max(1, math.ceil(len(rows) / leaf_size))
        )
        return range(first_leaf, len(self.leaves))


def sample_for_sharding(
    points: DataFrame, key: str, num_points: int, shard_rows: int, point_bytes: int
) -> tuple[pa.Table, int]:
    """Return a sample of the points and the fan-out (``fan``) that gives its tree a leaf per shard.

    The fan-out is 1 unless the sample is too small to define that many shards.
    """
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    rows_per_shard = min(shard_rows, max(SMALL_SHARD_ROWS, num_points // parallelism))
    fanout = max(
        1,
        math.ceil(
            num_points / rows_per_shard * SAMPLE_PER_LEAF * point_bytes / SAMPLE_BYTES
        ),
    )
    is_sampled = (
        F.pmod(F.xxhash64(key), F.lit(fanout * rows_per_shard)) < SAMPLE_PER_LEAF
    )
    return points.filter(is_sampled).toArrow().sort_by(key), fanout


def search_shards(
    df: DataFrame, num_shards: int, search_fn: ShardSearch, block_rows: int, schema: str
) -> DataFrame:
    """Partition by ``shard`` and call ``search_fn`` with each shard's residents and visitors.

    The ``visitor`` flag separates query rows from the shard's own (resident) rows. Only residents
    are held in memory; any number of visitors can be streamed in blocks of about ``block_rows``.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        residents, visitors = [], iter(())
        for batch in batches:
            num_residents = batch["visitor"].false_count
            residents.append(batch[:num_residents])
            if num_residents < len(batch):
                visitors = chain([batch[num_residents:]], batches)
                break
        if any(map(len, residents)):
            yield from search_fn(
                pa.Table.from_batches(residents), rebatch(visitors, block_rows)
            )

    partitioned = df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "visitor"
    )
    return partitioned.mapInArrow(search_partition, schema)


def rebatch(batches: Iterator[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _choose_split_radius(distances: np.ndarray) -> float | None:
    """Return a radius in a wide gap near the median distance.

    Return None if no gap leaves at least 1/16 of the points on each side.
    """
    sorted_distances = np.sort(distances).astype(float)
    inner_sizes = np.arange(1, len(sorted_distances))
    smaller_side = np.minimum(inner_sizes, len(sorted_distances) - inner_sizes)
    scores = (
        np.diff(sorted_distances)
        * smaller_side**2
        * (16 * smaller_side >= len(sorted_distances))
    )
    best_idx = scores.argmax()
    radius = sorted_distances[best_idx : best_idx + 2].mean()
    return (
        radius
        if scores[best_idx] > 0 and radius < sorted_distances[best_idx + 1]
        else None
    )
