"""Topic clustering for an unlabeled corpus: spherical k-means over feature-hashed word sketches.

Each iteration scans the sketches of all documents, and tasks emit only partial sums per topic.
Sketches and sums are integers, so the result does not depend on task completion order.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName
from viewtide.llm.words import TokenizedTexts, map_texts, raw_bytes

TOPICS = 8
# Convergence threshold: iterate while the objective improves by more than this fraction.
TOLERANCE = 0.02
# Shorter words are mostly stop words, which carry no topic information.
CONTENT_WORD_BYTES = 5

_SKETCH_DIMENSIONS = 128
_LANGUAGE_SLOTS = 512

Grouping = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_sketch(text: ColumnOrName) -> Column:
    """Hash the text's content words into an int8-quantized unit vector, or zeros if it has none."""
    return map_texts(text, _compute_sketches, "binary")


def with_topics(
    df: DataFrame, topics: int = TOPICS, seed: int = 0, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add a zero-based ``topic`` column based on ``sketch`` and ``lang``. Scans ``df`` repeatedly.

    Sketches are mean-centered per language first, or the clusters would just be the languages.
    """
    if topics < 1 or tolerance <= 0:
        raise ValueError(
            "there must be at least one topic, and the tolerance must be positive"
        )
    language_slot = F.pmod(F.hash("lang"), F.lit(_LANGUAGE_SLOTS))
    points = df.select("sketch", language_slot.alias("language"))
    sums, counts = _sums(
        points, lambda sketches, slots: (sketches, slots), _LANGUAGE_SLOTS
    )
    language_means = np.rint(sums / np.maximum(counts, 1)[:, None])

    def make_cluster_assigner(centroids: np.ndarray) -> Grouping:
        norms = np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
        directions = np.rint(centroids / norms * 2**20)

        def assign_clusters(
            sketches: np.ndarray, slots: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            centered = sketches - language_means[slots]
            return centered, (centered @ directions.T).argmax(axis=1)

        return assign_clusters

    centroids = np.random.default_rng(seed % 2**64).normal(
        size=(topics, _SKETCH_DIMENSIONS)
    )
    prev_objective, objective = -1.0, 0.0
    while objective > prev_objective * (1 + tolerance):
        centroids, _ = _sums(points, make_cluster_assigner(centroids), topics)
        prev_objective = objective
        objective = np.linalg.norm(centroids, axis=1).sum()
    final_assigner = make_cluster_assigner(centroids)

    @F.arrow_udf("int")
    def predict_topic(sketches: pa.Array, slots: pa.Array) -> pa.Array:
        return pa.array(
            final_assigner(_sketches_to_matrix(sketches), slots.to_numpy())[1],
            pa.int32(),
        )

    return df.withColumn("topic", predict_topic("sketch", language_slot))


def _compute_sketches(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    is_content = (pc.binary_length(words.vocabulary).to_numpy() >= CONTENT_WORD_BYTES)[
        words.code
    ]
    flat_idx = words.text_no * 2 * _SKETCH_DIMENSIONS + (
        words.hashes()[0] % (2 * _SKETCH_DIMENSIONS)
    ).astype(np.int64)
    counts = np.bincount(
        flat_idx[is_content], minlength=len(texts) * 2 * _SKETCH_DIMENSIONS
    )
    signed_counts = (counts[::2] - counts[1::2]).reshape(-1, _SKETCH_DIMENSIONS)
    damped = np.sign(signed_counts) * np.sqrt(np.abs(signed_counts))
    normalized = damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
    return pa.array(
        [row.tobytes() for row in np.rint(127 * normalized).astype(np.int8)],
        pa.binary(),
    )


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return (
        raw_bytes(sketches)[0]
        .view(np.int8)
        .reshape(-1, _SKETCH_DIMENSIONS)
        .astype(float)
    )


def _sums(
    points: DataFrame, assign_groups: Grouping, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the vectors in each group."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_groups, _SKETCH_DIMENSIONS + 1), np.int64)
        for batch in batches:
            vectors, group_ids = assign_groups(
                _sketches_to_matrix(batch["sketch"]), batch["language"].to_numpy()
            )
            for group_id in np.unique(group_ids):
                members = vectors[group_ids == group_id]
                sums[group_id] += np.append(members.sum(axis=0), len(members)).astype(
                    np.int64
                )
        flat_idx = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_idx, "part": sums.flat[flat_idx]})

    partial_sums = points.mapInArrow(compute_partial_sums, "cell bigint, part bigint")
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    sums = np.zeros((num_groups, _SKETCH_DIMENSIONS + 1))
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return sums[:, :-1], sums[:, -1]
