"""Channel segmentation using k-means on log-scaled subscriber, video and view counts.

Centers are initialized from equal-sized buckets by subscriber count, the split an analyst would
make manually, and each iteration can only improve on it. This also makes the result deterministic.
MLlib's k-means does not accept initial centers, so each iteration is implemented as an aggregation
that returns one row per segment.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.columns import all_true
from viewtide.operators.sequences import number_rows
from viewtide.sources.datasets import read_dataset

Point = tuple[float, ...]

FEATURE_NAMES = ("subscribers", "videos", "views")
# Converged when every center is within this distance (2% of a counter) of its cluster's mean.
TOLERANCE = 0.02
# Squared distances below this are floating-point error from computing the means.
_EPSILON = 1e-14


def build_channel_features(channels: DataFrame) -> DataFrame:
    """Return three ``ln(1 + counter)`` features per channel whose counters are all non-negative."""
    counters = schemas.CHANNEL_COUNTERS.names
    return channels.filter(all_true(F.col(name) >= 0 for name in counters)).select(
        "channel_id",
        "subscriber_count",
        *(
            F.log1p(counter).alias(feature)
            for counter, feature in zip(counters, FEATURE_NAMES)
        ),
    )


def fit_centers(points: DataFrame, segments: int) -> list[Point]:
    """Fit cluster centers with Lloyd's algorithm.

    The loop terminates because every iteration lowers the sum of squared distances. Fewer than
    ``segments`` centers are returned only if there are fewer distinct points.
    """
    ranked = number_rows(points, [], ["subscriber_count", "channel_id"])
    bucket = F.call_function(
        "div", (F.col("position") - 1) * segments, F.col("group_size")
    )
    centers = _compute_centroids(ranked.withColumn("segment", bucket))
    while centers:
        assigned = assign_segments(points, centers)
        means = _compute_centroids(assigned)
        if len(means) < segments and (outlier := _find_farthest_point(assigned)):
            means.append(outlier)
        elif (
            len(means) == len(centers)
            and max(map(math.dist, means, centers)) <= TOLERANCE
        ):
            break
        centers = means
    return centers


def assign_segments(points: DataFrame, centers: list[Point]) -> DataFrame:
    """Add each point's nearest ``center``, its ``segment`` index and the squared ``distance``."""
    center_array = F.lit([list(center) for center in centers]).cast(
        "array<array<double>>"
    )

    def squared_distance(center: Column) -> Column:
        deltas = [F.col(feature) - center[i] for i, feature in enumerate(FEATURE_NAMES)]
        return sum(delta * delta for delta in deltas)

    return (
        points.withColumn("distances", F.transform(center_array, squared_distance))
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "segment",
            (F.array_position("distances", F.col("distance")) - 1).cast("int"),
        )
        .withColumn("center", center_array[F.col("segment")])
    )


def _compute_centroids(assigned: DataFrame) -> list[Point]:
    means = assigned.groupBy("segment").avg(*FEATURE_NAMES).collect()
    return [tuple(row[1:]) for row in sorted(means)]


def _find_farthest_point(assigned: DataFrame) -> Point | None:
    """Return the point farthest from its center, used to reseed an empty segment.

    Return None if every point coincides with a center.
    """
    candidates = assigned.filter(F.col("distance") > _EPSILON)
    row = (
        candidates.orderBy(F.desc("distance"), "channel_id")
        .select(*FEATURE_NAMES)
        .first()
    )
    return tuple(row) if row else None


def segment_channels(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster channels by size so each can be compared with its peers.

    Each row includes its segment's center on the ``ln(1 + counter)`` scale. Channels with a null or
    negative counter are excluded.
    """
    points = build_channel_features(read_dataset(spark, data_dir, "channels"))
    return assign_segments(points, fit_centers(points, segments)).select(
        "channel_id",
        "segment",
        *(
            F.col("center")[i].alias(f"center_{name}")
            for i, name in enumerate(FEATURE_NAMES)
        ),
    )
