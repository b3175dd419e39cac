"""Nearest neighbor search by inner product, using a vantage-point tree per shard.

Adding one coordinate maps all vectors onto a sphere, where the largest inner product corresponds to
the smallest Euclidean distance and the triangle inequality holds (Bachrach et al., "Speeding up the
Xbox recommender system using a Euclidean transformation for inner-product spaces", 2014).

A tree built from a sample assigns each vector to one shard. A query first searches the shard it maps
to, its home shard. The distance to its k-th neighbor there, divided by the pruning ``factor``, is
its search radius: other shards and their subtrees are searched only if their triangle inequality
bound is within that radius. A factor of 1 gives exact results. Queries are shuffled to the shards
and processed in batches, so their number is not limited.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm import vantage
from viewtide.llm.frames import project
from viewtide.llm.vantage import VantagePointTree
from viewtide.operators.ranking import top_per_group
from viewtide.session import checkpoint_rows

NUM_NEIGHBORS = 20
SHARD_BYTES = 32 << 20
# Tuning evaluates these factors on a sample of at most TUNING_QUERIES queries.
PRUNING_FACTORS = (1.25, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0)
TUNING_QUERIES = 200
TARGET_RECALL = 0.97

_LEAF_SIZE = 128
_BLOCK_ROWS = 2_000
_PRODUCTS_PER_BATCH = 1 << 21
# Upper bound on the rounding error of a distance on the unit sphere.
_EPSILON = 1e-6

_PROBE_SCHEMA = "query_id bigint, factor double, floor double, vector array<double>"
_RESULT_SCHEMA = f"{_PROBE_SCHEMA}, ids array<bigint>, scores array<double>"


class VectorIndex:
    """An index of ``(vec_id, embedding)`` rows, partitioned into shards of about ``shard_bytes``.

    Candidates and queries are dropped if their id is null or their vector is null, zero, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Short vectors are zero-padded.
    """

    def __init__(self, vectors: DataFrame, shard_bytes: int = SHARD_BYTES):
        self._points = checkpoint_rows(_filter_valid_vectors(vectors))
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        count, width, max_squared_norm = self._points.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        self._sphere = _SphereTransform(
            width or 1, float(np.sqrt(max_squared_norm or 1))
        )
        vector_bytes = 8 * self._sphere.width
        sample, fanout = vantage.sample_for_sharding(
            self._points, "id", count, shard_bytes // vector_bytes + 1, vector_bytes
        )
        sample_points = self._sphere.points(self._sphere.matrix(sample))
        self._map = VantagePointTree(
            sample_points, _chord_distance, vantage.SAMPLE_PER_LEAF, fanout
        )

    def search(
        self, queries: DataFrame, k: int = NUM_NEIGHBORS, factor: float = 1.0
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbors per query as ``(query_id, rank, vec_id, score)``.

        ``score`` is the inner product of the original vectors, summed from left to right in double
        precision. Ties are broken by ascending id, and the row with the query's own id is excluded.
        """
        return self._search(_filter_valid_vectors(queries), k, [factor]).drop("factor")

    def recalls(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBORS,
        factors: Sequence[float] = PRUNING_FACTORS,
    ) -> dict[float, float]:
        """Measure each pruning factor's recall against exact search on a sample of queries."""
        sample = (
            _filter_valid_vectors(queries)
            .orderBy(F.xxhash64("id"), "id")
            .limit(TUNING_QUERIES)
        )
        exact_neighbors = (
            self._search(sample, k, [1.0, *factors])
            .groupBy("query_id", "vec_id")
            .agg(F.collect_set("factor").alias("factors"))
            .filter(F.array_contains("factors", 1.0))
        )
        recall_exprs = (
            F.avg(F.array_contains("factors", float(f)).cast("int")) for f in factors
        )
        factor_recalls = zip(factors, exact_neighbors.agg(*recall_exprs).first())
        return {
            factor: 1.0 if recall is None else recall
            for factor, recall in factor_recalls
        }

    def tune(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBORS,
        min_recall: float = TARGET_RECALL,
    ) -> float:
        """Return the largest of ``PRUNING_FACTORS`` that meets ``min_recall``, or 1 if none does."""
        recalls = self.recalls(queries, k)
        return max(
            (factor for factor in recalls if recalls[factor] >= min_recall), default=1.0
        )

    def _search(
        self, queries: DataFrame, k: int, factors: Sequence[float]
    ) -> DataFrame:
        if k < 1 or min(factors) < 1:
            raise ValueError("neither k nor the factor can be less than 1")
        probes = project(
            queries,
            query_id="id",
            factor=F.explode(F.lit(sorted(set(map(float, factors))))),
            floor=F.lit(-np.inf),
            vector="vector",
        )
        home_results = checkpoint_rows(self._visit(probes, k, abroad=False))
        cross_shard_results = self._visit(
            home_results.select(*probes.columns), k, abroad=True
        )
        candidates = home_results.union(cross_shard_results).select(
            "query_id",
            "factor",
            F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score"),
        )
        top_k = top_per_group(
            candidates, ["query_id", "factor"], [F.desc("score"), "vec_id"], k
        )
        return top_k.select(
            "query_id", "factor", F.col("rank_no").alias("rank"), "vec_id", "score"
        )

    def _visit(self, probes: DataFrame, k: int, abroad: bool) -> DataFrame:
        """Search each probe's home shard or, if ``abroad``, the other shards in its search radius."""
        sphere, shard_map = self._sphere, self._map

        @F.arrow_udf("int")
        def assign_shard(ids: pa.Array, vectors: pa.Array) -> pa.Array:
            points = sphere.points(sphere.matrix(pa.table({"vector": vectors})))
            return pa.array(shard_map.homes(points, _salts(ids)))

        sharded_points = self._points.withColumn("shard", assign_shard("id", "vector"))
        route = partial(
            _route_queries, sphere=sphere, shard_map=shard_map, abroad=abroad
        )
        routed_probes = probes.mapInArrow(route, f"{_PROBE_SCHEMA}, shard int")
        rows = sharded_points.unionByName(routed_probes, allowMissingColumns=True)
        rows = rows.withColumn("visitor", F.col("id").isNull())
        search = partial(_search_shard, sphere=sphere, k=k)
        return vantage.search_shards(
            rows, len(shard_map.leaves), search, _BLOCK_ROWS, _RESULT_SCHEMA
        )


class _SphereTransform:
    """Maps vectors with at most ``width`` dimensions and norm ``radius`` onto the unit sphere."""

    def __init__(self, width: int, radius: float):
        self.width, self.radius = width, radius

    def matrix(self, rows: pa.Table) -> np.ndarray:
        vectors = rows["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), lengths.max(initial=self.width)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix[:, : self.width]

    def points(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - _l2_norms(scaled) ** 2))]
        )

    def queries(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [matrix / _l2_norms(matrix)[:, None], np.zeros(len(matrix))]
        )

    def reach(
        self, lengths: np.ndarray, min_scores: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        """Convert ``min_scores`` to search radii, given query norms and pruning factors."""
        return (
            np.sqrt(np.maximum(0, 2 - 2 * min_scores / lengths / self.radius)) / factors
            + _EPSILON
        )


class _TopK:
    """Tracks the running top ``k`` candidates for each query in a batch."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_rows = np.unique(rows)
        k = self.scores.shape[1]
        rows = np.append(rows, np.repeat(affected_rows, k))
        ids = np.append(ids, self.ids[affected_rows])
        scores = np.append(scores, self.scores[affected_rows])
        order = np.lexsort([ids, -scores, rows])
        top_indices = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
        ]
        self.ids[affected_rows], self.scores[affected_rows] = (
            ids[top_indices],
            scores[top_indices],
        )

    def lists(self) -> dict[str, pa.Array]:
        is_filled = self.scores > -np.inf
        offsets = np.append(0, is_filled.sum(axis=1).cumsum()).astype(np.int32)
        columns = {"ids": self.ids, "scores": self.scores}
        return {
            name: pa.ListArray.from_arrays(offsets, v[is_filled])
            for name, v in columns.items()
        }


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall("vector", lambda x: F.abs(x) < np.inf)
    return (
        project(vectors, id=F.col("vec_id").cast("bigint"), vector=vector)
        .filter(
            F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-150)


def _chord_distance(points: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this gives identical distances regardless of how points are batched.
    return np.sqrt(np.maximum(0, 2 - 2 * (points * vantage_point).sum(axis=1)))


def _salts(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        ids.to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 33
    ).astype(np.int64)


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    sphere: _SphereTransform,
    shard_map: VantagePointTree,
    abroad: bool,
) -> Iterator[pa.RecordBatch]:
    for probes in vantage.rebatch(batches, _BLOCK_ROWS):
        matrix = sphere.matrix(probes)
        queries = sphere.queries(matrix)
        home_shards = shard_map.homes(queries, _salts(probes["query_id"]))
        if not abroad:
            yield from probes.append_column("shard", [home_shards]).to_batches()
            continue
        min_scores = probes["floor"].to_numpy()
        factors = probes["factor"].to_numpy()
        for shard, rows in shard_map.walk(
            queries, sphere.reach(_l2_norms(matrix), min_scores, factors)
        ):
            routed_probes = probes.take(rows[home_shards[rows] != shard])
            shard_ids = np.full(len(routed_probes), shard, np.int32)
            yield from routed_probes.append_column("shard", [shard_ids]).to_batches()


def _search_shard(
    residents: pa.Table, visitors: Iterator[pa.Table], sphere: _SphereTransform, k: int
) -> Iterator[pa.RecordBatch]:
    ids, vectors = _limit_duplicate_vectors(
        residents["id"].to_numpy(), sphere.matrix(residents), k + 1
    )
    tree = VantagePointTree(sphere.points(vectors), _chord_distance, _LEAF_SIZE)
    for probes in visitors:
        matrix = sphere.matrix(probes)
        queries = sphere.queries(matrix)
        norms = _l2_norms(matrix)
        top_k = _TopK(len(probes), k)
        query_ids = probes["query_id"].to_numpy()
        factors = probes["factor"].to_numpy()
        min_scores = probes["floor"].to_numpy().copy()
        search_radii = sphere.reach(norms, min_scores, factors)
        for leaf, rows in _walk_nearest_leaf_first(tree, queries, search_radii):
            members = tree.leaves[leaf]
            approx_scores = matrix[rows] @ vectors[members].T
            is_not_self = query_ids[rows, None] != ids[members]
            thresholds = np.maximum(
                min_scores[rows],
                _kth_largest(np.where(is_not_self, approx_scores, -np.inf), k),
            )
            thresholds -= _EPSILON * sphere.radius * norms[rows]
            row_indices, member_indices = np.nonzero(
                is_not_self & (approx_scores >= thresholds[:, None])
            )
            query_rows = rows[row_indices]
            vector_rows = members[member_indices]
            top_k.offer(
                query_rows,
                ids[vector_rows],
                _deterministic_dot_products(matrix, query_rows, vectors, vector_rows),
            )
            min_scores[rows] = np.maximum(min_scores[rows], top_k.scores[rows, -1])
            search_radii[rows] = sphere.reach(
                norms[rows], min_scores[rows], factors[rows]
            )
        probe_columns = {"query_id": query_ids, "factor": factors, "floor": min_scores}
        yield from pa.table(
            {**probe_columns, "vector": probes["vector"], **top_k.lists()}
        ).to_batches()


def _walk_nearest_leaf_first(
    tree: VantagePointTree, queries: np.ndarray, reach: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Like ``tree.walk``, but visit each query's own leaf first to shrink its search radius early."""
    home_leaves = tree.homes(queries, np.zeros(len(queries), np.int64))
    for leaf in np.unique(home_leaves):
        yield leaf, np.flatnonzero(home_leaves == leaf)
    for leaf, rows in tree.walk(queries, reach):
        yield leaf, rows[home_leaves[rows] != leaf]


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, ...]:
    """Keep the ``max_copies`` smallest ids per distinct vector; the rest always lose the tie-break."""
    _, group_ids = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort([ids, group_ids])
    keep_indices = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_copies
    ]
    return ids[keep_indices], vectors[keep_indices]


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray | float:
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else -np.inf


def _deterministic_dot_products(
    queries: np.ndarray,
    query_rows: np.ndarray,
    vectors: np.ndarray,
    vector_rows: np.ndarray,
) -> np.ndarray:
    """Compute inner products in a fixed summation order so equal vectors always get equal scores."""
    batch_size = max(1, _PRODUCTS_PER_BATCH // queries.shape[1])
    scores = np.empty(len(query_rows))
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (
            queries[query_rows[batch]] * vectors[vector_rows[batch]]
        ).cumsum(1)[:, -1]
    return scores
