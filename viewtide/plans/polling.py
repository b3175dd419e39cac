"""Prioritization of videos for the collectors' polling quota."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import defaults
from viewtide.functions.metrics import counter_delta
from viewtide.functions.times import (
    Instant,
    as_instant,
    hours_between,
    period_start,
    read_time,
)
from viewtide.operators.ranking import top_rows
from viewtide.plans.snapshots import filter_with_views
from viewtide.sources.datasets import read_dataset

# Minimum observation span or video age for a view rate; a single burst of polls is unreliable.
MIN_HOURS = 1.0


def unseen_views(snapshots: DataFrame, now: Instant, hours: int) -> DataFrame:
    """Estimate the views gained since the last poll for each video polled at or before ``now``."""
    as_of = as_instant(now)
    polled = filter_with_views(snapshots).filter(F.col("polled_at") <= as_of)
    hour = period_start("polled_at").alias("hour")
    hourly = polled.groupBy("video_id", hour, "published_at").agg(
        F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"),
        F.min("views").alias("least"),
        F.max("views").alias("most"),
    )
    video_window = Window.partitionBy("video_id")
    recent = (
        hourly.withColumn(
            "published", F.min(read_time("published_at")).over(video_window)
        )
        .withColumn(
            "hours_back", hours_between("hour", F.max("hour").over(video_window))
        )
        .filter(F.col("hours_back") <= hours)
    )
    last_poll = F.max("last_poll")
    views = F.max("most")
    observed_hours, age_hours = (
        hours_between(F.min(start), last_poll) for start in ("first_poll", "published")
    )
    observed_rate = counter_delta(F.min("least"), views) / F.greatest(
        observed_hours, F.lit(MIN_HOURS)
    )
    lifetime_rate = views / F.greatest(age_hours, F.lit(MIN_HOURS))
    view_rate = F.when(
        (observed_hours < MIN_HOURS) & (age_hours >= 0), lifetime_rate
    ).otherwise(observed_rate)
    return recent.groupBy("video_id").agg(
        last_poll.alias("last_polled_at"),
        view_rate.alias("views_per_hour"),
        (view_rate * hours_between(last_poll, F.lit(as_of))).alias("unseen_views"),
    )


def plan_next_polls(
    spark: SparkSession,
    data_dir: str,
    now: Instant = defaults.FEED_NOW,
    hours: int = 48,
    quota: int = 100,
) -> DataFrame:
    """Select the ``quota`` videos with the most estimated views gained since their last poll.

    Every video is eligible, however long ago it was polled. Views are extrapolated from its rate
    over the ``hours`` clock hours up to its own last poll, falling back to its lifetime average if
    the observation span is too short.
    """
    videos = unseen_views(read_dataset(spark, data_dir, "snapshots"), now, hours)
    return top_rows(
        videos, [F.desc("unseen_views"), "last_polled_at", "video_id"], quota
    )
