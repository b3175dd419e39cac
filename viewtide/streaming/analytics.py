"""Hourly video and channel tables, updated incrementally from the processing topic.

The initial backlog is processed as one batch before a watermark exists, so none of it is late.
After that, a window stays open until the latest poll time is ``lateness`` past its end; its state
is then evicted and its row is final. For the watermark, poll times are capped at the arrival time.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtide import defaults, schemas
from viewtide.functions.times import Instant, utc_date
from viewtide.plans import windows
from viewtide.plans.dashboard import rank_titles
from viewtide.plans.messages import decode_snapshots
from viewtide.plans.snapshots import flatten
from viewtide.session import resolve_output_folder
from viewtide.sources.layouts import open_table
from viewtide.sources.topics import PROCESSING_TOPIC, Topics, open_topics
from viewtide.streaming.collector import collect_snapshots
from viewtide.streaming.runner import (
    await_streams,
    get_checkpoint_dir,
    start_stream,
    resolve_start_timestamp,
)


def _build_video_entries(readings: DataFrame) -> DataFrame:
    return windows.to_video_entries(windows.video_hours(readings))


def _build_channel_entries(readings: DataFrame) -> DataFrame:
    return windows.to_channel_entries(windows.channel_hours(readings))


HOURLY_TABLES = {
    "video_hours": _build_video_entries,
    "channel_hours": _build_channel_entries,
}


def maintain_hourly_tables(
    table_names: Sequence[str],
    topics: Topics,
    out_dir: str | None,
    start: Instant,
    lateness: str,
    every: str | None,
) -> list[DataFrame]:
    """Run one stream per table concurrently, each with its own checkpoint; return the tables."""
    spark = topics.spark
    out_dir = resolve_output_folder(spark, out_dir)

    def start_query(name: str) -> StreamingQuery:
        table = open_table(spark, out_dir, name)
        checkpoint_dir = get_checkpoint_dir(out_dir, name)
        table.create_if_absent()
        records = topics.subscribe(
            [PROCESSING_TOPIC], resolve_start_timestamp(spark, start, checkpoint_dir)
        )
        readings = flatten(decode_snapshots(records), "appended_at")
        readings = windows.with_watermark(readings, lateness, arrival="appended_at")
        updates = HOURLY_TABLES[name](readings).withColumn(
            "window_date", utc_date("window_start")
        )
        return start_stream(
            updates, checkpoint_dir, table.upsert, every, stateful_mode="update"
        )

    await_streams(map(start_query, table_names))
    return [open_table(spark, out_dir, name).read() for name in table_names]


def stream_video_analytics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Instant = "earliest",
    lateness: str = defaults.ALLOWED_LATENESS,
    brokers: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``video_hours`` with totals, growth and engagement per video and hourly window.

    Messages without a parsable timestamp are skipped; duplicates are counted. Returns the table.
    """
    topics = open_topics(spark, data_dir, brokers)
    (table,) = maintain_hourly_tables(
        ["video_hours"], topics, out_dir, start, lateness, every
    )
    return table.select(
        "doc_id",
        *windows.VIDEO_GROUP,
        *("window_start", "window_end", "total_views", "total_likes", "total_comments"),
        *("views_per_hour", "likes_per_hour", "comments_per_hour"),
        *(
            "views_growth_rate",
            "likes_growth_rate",
            "comments_growth_rate",
            "engagement_rate",
        ),
    )


def stream_channel_analytics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Instant = "earliest",
    lateness: str = defaults.ALLOWED_LATENESS,
    brokers: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``channel_hours`` with mean counters per channel, publish date and hourly window.

    Messages without a parsable timestamp are skipped; duplicates are counted. Returns the table.
    """
    topics = open_topics(spark, data_dir, brokers)
    (table,) = maintain_hourly_tables(
        ["channel_hours"], topics, out_dir, start, lateness, every
    )
    bounds = ("window_start", "window_end")
    return table.select(
        "doc_id", *windows.CHANNEL_GROUP, *bounds, *schemas.CHANNEL_METRICS.names
    )


def stream_hourly_analytics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Instant = "earliest",
    lateness: str = defaults.ALLOWED_LATENESS,
    brokers: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run both hourly streams concurrently, and report each table's row count and time range."""
    topics = open_topics(spark, data_dir, brokers)
    tables = maintain_hourly_tables(
        list(HOURLY_TABLES), topics, out_dir, start, lateness, every
    )
    reports = (
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("entries"),
            F.min("window_start").alias("covered_from"),
            F.max("window_end").alias("covered_to"),
        )
        for name, table in zip(HOURLY_TABLES, tables)
    )
    return reduce(DataFrame.union, reports)


def responses_to_top_channels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brokers: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Run the pipeline end to end, from raw API responses to the channel leaderboard.

    Collects and publishes snapshots, runs the channel stream, and ranks all of ``channel_hours``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    collect_snapshots(spark, data_dir, out_dir, brokers)
    return rank_titles(
        stream_channel_analytics(spark, out_dir, out_dir, brokers=brokers), limit
    )
