"""Anomaly scoring for videos with artificially inflated counters.

Organic like and comment rates fall within a typical range. This baseline is estimated across videos
from the medians and quartiles of log rates, which are robust to inflated outliers. Purchased likes
or comments push a rate above the baseline. Purchased views push it below, or arrive in a burst with
a much lower like rate than the same video has at other times. Scores are in standard deviations.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.times import period_start
from viewtide.plans.history import TRACKED_COUNTERS, load_all_readings
from viewtide.plans.snapshots import filter_with_views
from viewtide.session import resolve_output_folder, checkpoint_rows
from viewtide.sources.datasets import write_result

REACTION_COLUMNS = ("likes", "comments")

# Minimum views a video must gain to be used for estimating rates.
MIN_VIEWS = 1_000
# Additive smoothing for observed and expected counts, so noise in small counts scores low.
PSEUDOCOUNT = 10
MIN_SPREAD = 0.25
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_video_gains(readings: DataFrame) -> DataFrame:
    """Compute each video's counter gains over the tracked period and its ``burst`` score.

    ``burst`` is the largest hourly shortfall in likes relative to the video's rate in other hours.
    Gains are measured against the running maximum, so dips and zeros from withheld counts add
    nothing. A counter that is never positive is treated as hidden and has a null gain.
    """
    counters = {
        name: F.col("statistics")[counter] for name, counter in TRACKED_COUNTERS.items()
    }
    hourly = (
        filter_with_views(readings)
        .groupBy("video_id", period_start("polled_at").alias("hour"))
        .agg(
            *(
                F.max(F.when(value > 0, value)).alias(name)
                for name, value in counters.items()
            ),
            *(
                F.min(F.when(value > 0, value)).alias(f"{name}_low")
                for name, value in counters.items()
            ),
        )
    )
    video_window = Window.partitionBy("video_id")
    preceding_window = video_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def hourly_gain(name: str) -> Column:
        start = F.coalesce(F.max(name).over(preceding_window), f"{name}_low")
        return (F.col(name) - F.least(start, name)).alias(name)

    def sum_other_hours(name: str) -> Column:
        return F.sum(name).over(video_window) - F.col(name)

    like_rate = F.when(
        sum_other_hours("views") >= MIN_VIEWS,
        sum_other_hours("likes") / sum_other_hours("views"),
    )
    return (
        hourly.select("video_id", *map(hourly_gain, TRACKED_COUNTERS))
        .withColumn(
            "burst", -_smoothed_log_ratio(F.col("likes"), like_rate * F.col("views"))
        )
        .groupBy("video_id")
        .agg(
            *(F.sum(name).alias(f"{name}_gained") for name in TRACKED_COUNTERS),
            F.max("burst").alias("burst"),
        )
    )


def fit_baselines(gains: DataFrame) -> DataFrame:
    """Return one row with each reaction's median ``*_rate`` per view and log-rate ``*_spread``."""
    aggs = []
    for name in REACTION_COLUMNS:
        log_rate = F.log((F.col(f"{name}_gained") + 0.5) / F.col("views_gained"))
        quartiles = F.percentile_approx(log_rate, [0.25, 0.5, 0.75])
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(MIN_SPREAD)
        )
        aggs += [
            F.exp(quartiles[1]).alias(f"{name}_rate"),
            spread.alias(f"{name}_spread"),
        ]
    return gains.filter(F.col("views_gained") >= MIN_VIEWS).agg(*aggs)


def score_videos(gains: DataFrame, baselines: Row, threshold: float) -> DataFrame:
    """Add expected reactions, ``score``, the ``suspicious`` flag and the ``suspect`` counter."""
    expected = {
        name: F.col("views_gained") * F.lit(baselines[f"{name}_rate"]).cast("double")
        for name in REACTION_COLUMNS
    }
    likes_z, comments_z = (
        _smoothed_log_ratio(F.col(f"{name}_gained"), expected[name])
        / baselines[f"{name}_spread"]
        for name in REACTION_COLUMNS
    )
    # Bursts aside, views are anomalous only to the extent that every visible reaction falls short.
    views_z = F.greatest(
        -F.greatest(likes_z, comments_z), F.col("burst") / baselines["likes_spread"]
    )
    z_scores = {"views": views_z, "likes": likes_z, "comments": comments_z}
    scored = gains.withColumns(z_scores).withColumn(
        "score", F.greatest(*z_scores, F.lit(0.0))
    )
    is_suspicious = F.col("score") >= threshold
    suspect = F.coalesce(
        *(F.when(F.col(name) == F.col("score"), name) for name in z_scores)
    )
    return scored.select(
        *gains.drop("burst").columns,
        *(value.alias(f"expected_{name}") for name, value in expected.items()),
        "score",
        is_suspicious.alias("suspicious"),
        F.when(is_suspicious, suspect).alias("suspect"),
    )


def _smoothed_log_ratio(observed: Column, expected: Column) -> Column:
    return F.log((observed.cast("double") + PSEUDOCOUNT) / (expected + PSEUDOCOUNT))


def suspicious_engagement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 3.0,
) -> DataFrame:
    """Score every tracked video for signs of purchased views, likes or comments.

    Videos scoring at least ``threshold`` are flagged ``suspicious``, and ``suspect`` names the
    anomalous counter. The fitted baselines are written to ``engagement_norms``.
    """
    gains = checkpoint_rows(compute_video_gains(load_all_readings(spark, data_dir)))
    baselines = write_result(
        fit_baselines(gains), resolve_output_folder(spark, out_dir), "engagement_norms"
    )
    return score_videos(gains, baselines.first(), threshold)
