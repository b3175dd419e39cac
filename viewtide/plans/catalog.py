"""Breakdowns of the current videos by tag, category, length and channel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import all_present
from viewtide.functions.metrics import (
    UNKNOWN,
    category_or_unknown,
    engagement_ratio,
    total,
)
from viewtide.functions.text import clean_tags
from viewtide.operators.ranking import top_per_group
from viewtide.plans.snapshots import channel_id
from viewtide.sources.datasets import read_dataset

# Minimum duration in seconds for each length band, longest first.
LENGTH_BANDS = {"long": 1201, "medium": 61, "short": 1}


def length_band() -> Column:
    """Bucket ``duration_seconds`` into a band. Live videos have no duration and map to unknown."""
    bands = (
        F.when(F.col("duration_seconds") >= min_seconds, name)
        for name, min_seconds in LENGTH_BANDS.items()
    )
    return F.coalesce(*bands, F.lit(UNKNOWN))


def reach_by_tag(videos: DataFrame) -> DataFrame:
    """Compute video count, channel count, total views and mean engagement per tag."""
    tagged = _select_metrics(videos, F.explode(clean_tags("tags")).alias("tag"))
    return _aggregate_by_channel(tagged, "tag").groupBy("tag").agg(*_reach_aggregates())


def reach_by_category(videos: DataFrame) -> DataFrame:
    """Compute reach metrics by category and length band, with subtotals and a grand total."""
    levels = ["category_id", "length_band"]
    banded = _select_metrics(
        videos,
        category_or_unknown().alias("category_id"),
        length_band().alias("length_band"),
    )
    channel_totals = _aggregate_by_channel(banded, *levels)
    grouped = channel_totals.groupingSets([levels, levels[:1]], *levels).agg(
        *_reach_aggregates()
    )
    # Unlike rollup, a separate aggregation returns a grand total row even for empty input.
    rollup = grouped.unionByName(
        channel_totals.agg(*_reach_aggregates()), allowMissingColumns=True
    )
    grain = F.when(F.isnull("category_id"), "total").when(
        F.isnull("length_band"), "category"
    )
    return rollup.select(grain.otherwise("detail").alias("grain"), "*")


def rank_channel_videos(
    videos: DataFrame, channels: DataFrame, limit: int
) -> DataFrame:
    """Return each channel's most viewed videos, applying the limit before joining to its totals."""
    viewed_videos = videos.select(
        channel_id(), "video_id", "title", "statistics.view_count"
    ).filter(all_present("channel_id") & (F.col("view_count") > 0))
    views = F.col("view_count")
    subscribers = F.col("subscriber_count")
    totals = viewed_videos.groupBy("channel_id").agg(
        F.sum(views.cast("double")).alias("channel_views")
    )
    return (
        top_per_group(viewed_videos, ["channel_id"], [views.desc(), "video_id"], limit)
        .join(totals, "channel_id")
        .join(channels.select("channel_id", subscribers), "channel_id", "left")
        .select(
            "channel_id",
            "video_id",
            "rank_no",
            "title",
            views,
            (views / F.col("channel_views")).alias("view_share"),
            F.when(subscribers > 0, views / subscribers).alias("views_per_subscriber"),
        )
    )


def _select_metrics(videos: DataFrame, *group_cols: Column) -> DataFrame:
    return videos.select(
        *group_cols,
        channel_id(),
        "statistics.view_count",
        engagement_ratio().alias("ratio")
    )


def _aggregate_by_channel(videos: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate by group and channel ahead of the exact distinct channel count."""
    return videos.groupBy(*group_cols, "channel_id").agg(
        F.count("*").alias("videos"),
        F.sum("view_count").alias("views"),
        F.sum("ratio").alias("ratio_sum"),
        F.count("ratio").alias("ratio_count"),
    )


def _reach_aggregates() -> list[Column]:
    return [
        total("videos").alias("video_count"),
        F.count_distinct("channel_id").alias("channel_count"),
        total("views").alias("total_views"),
        F.try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias("avg_engagement"),
    ]


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and engagement per tag for the current videos.

    Tags are case-insensitive, trimmed and deduplicated per video. All counts are exact.
    """
    return reach_by_tag(read_dataset(spark, data_dir, "videos"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current videos by category and length band.

    ``grain`` distinguishes detail rows, category subtotals and the grand total. Channel counts are
    distinct within each row, so they are not additive.
    """
    return reach_by_category(read_dataset(spark, data_dir, "videos"))


def channel_top_videos(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return each channel's top videos and their share of its views.

    ``view_share`` is a fraction of the views across all the channel's videos.
    ``views_per_subscriber`` is null if the channel is unknown or has no positive subscriber count.
    """
    return rank_channel_videos(
        read_dataset(spark, data_dir, "videos"),
        read_dataset(spark, data_dir, "channels"),
        limit,
    )
