"""Long-term aggregates per channel and per video, and chart data for the trend dashboard."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import defaults, schemas
from viewtide.functions.columns import all_present
from viewtide.functions.metrics import engagement_ratio, counter_range, mean, total
from viewtide.functions.text import is_keyword
from viewtide.functions.times import (
    Instant,
    as_instant,
    truncate_timestamp,
    period_start,
    read_time,
)
from viewtide.operators.ranking import top_rows
from viewtide.sources.datasets import read_dataset


def summarize_channels(stats: DataFrame) -> DataFrame:
    """Compute unweighted means of hourly metrics and their time range per channel and title."""
    return stats.groupBy("channel_id", "channel_title").agg(
        mean("avg_engagement").alias("overall_engagement"),
        mean("avg_likes").alias("overall_likes"),
        mean("avg_views").alias("overall_views"),
        total("video_count").alias("total_videos"),
        F.min(read_time("window_start")).alias("first_seen"),
        F.max(read_time("window_end")).alias("last_seen"),
    )


def summarize_videos(stats: DataFrame) -> DataFrame:
    """Compute mean counters, growth and the tracked time range per video and label set."""
    parsed_stats = stats.withColumn("polled_at", read_time("polled_at"))
    return parsed_stats.groupBy(*schemas.VIDEO_LABELS.names).agg(
        F.avg("view_count").alias("avg_views"),
        F.avg("like_count").alias("avg_likes"),
        counter_range("view_count").alias("view_growth"),
        counter_range("like_count").alias("like_growth"),
        F.count("*").alias("data_points"),
        F.min("polled_at").alias("first_tracked"),
        F.max("polled_at").alias("last_tracked"),
    )


def most_viewed_titles(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` titles by peak view count, grouping videos with the same title."""
    titles = (
        snapshots.filter(is_keyword("title") & all_present("statistics.view_count"))
        .groupBy("title")
        .agg(F.max("statistics.view_count").alias("max_views"))
    )
    ranked = top_rows(titles, [F.desc("max_views"), "title"], limit)
    return ranked.select("title", "rank_no", "max_views")


def engagement_buckets(snapshots: DataFrame, sizes: Sequence[str]) -> DataFrame:
    """Compute mean engagement per calendar bucket, rolling up all sizes from one hourly pass."""
    hourly = snapshots.groupBy(period_start("polled_at").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.sum(engagement_ratio()).alias("ratio_sum"),
        F.count(engagement_ratio()).alias("ratio_count"),
    )
    group_keys, sizes = ("bucket_size", "bucket_start"), sorted(set(sizes))
    buckets = F.array(
        *(F.struct(F.lit(size), truncate_timestamp("hour", size)) for size in sizes)
    )
    return (
        hourly.select("*", F.inline(buckets).alias(*group_keys))
        .groupBy(*group_keys)
        .agg(
            F.sum("readings").alias("doc_count"),
            F.try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias(
                "avg_engagement"
            ),
        )
    )


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole ``channel_stats`` collection to one row per channel and title.

    The averages are means of hourly means. Like ``video_count``, ``total_videos`` counts snapshots
    rather than distinct videos.
    """
    return summarize_channels(read_dataset(spark, data_dir, "channel_stats"))


def video_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole ``video_stats`` collection to one row per video.

    A change of title, channel or publish date produces a separate row. Records with an unparseable
    timestamp still contribute to the metrics.
    """
    return summarize_videos(read_dataset(spark, data_dir, "video_stats"))


def top_videos(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank titles by their all-time peak view count.

    Videos with the same title share one row. Titles longer than 256 characters are excluded.
    """
    return most_viewed_titles(read_dataset(spark, data_dir, "snapshots"), limit)


def engagement_histogram(
    spark: SparkSession,
    data_dir: str,
    now: Instant = defaults.FEED_NOW,
    days: int = 365,
    sizes: Sequence[str] = ("hour", "day", "week"),
) -> DataFrame:
    """Compute snapshot counts and mean engagement per hour, day and week for the trend chart.

    Covers the last ``days`` days up to ``now``. Buckets align with the UTC calendar, and empty
    buckets are omitted.
    """
    end = as_instant(now)
    in_range = F.col("polled_at").between(end - timedelta(days=days), end)
    return engagement_buckets(
        read_dataset(spark, data_dir, "snapshots").filter(in_range), sizes
    )
