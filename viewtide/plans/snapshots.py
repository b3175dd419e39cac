"""Snapshot transformations shared by other jobs, and ingestion lag metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import all_present
from viewtide.functions.metrics import engagement_ratio
from viewtide.functions.times import (
    MICROS_PER_HOUR,
    hours_between,
    micros_between,
    period_start,
    read_time,
)
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import latest_per_group
from viewtide.operators.sequences import nearest_rank, number_rows
from viewtide.session import checkpoint_rows
from viewtide.sources.datasets import read_dataset

ARRIVAL_ORDER = ("received_at", "snapshot_id")
COUNTERS = (
    "statistics.view_count",
    "statistics.like_count",
    "statistics.comment_count",
)


def channel_id() -> Column:
    """Return the channel ID column of a snapshot or stored video."""
    return F.col("channel_info.id").alias("channel_id")


def channel_title() -> Column:
    """Return the channel title column of a snapshot or stored video."""
    return F.col("channel_info.title").alias("channel_title")


def flatten(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten snapshots to ``extra_columns``, labels, counters, event time and engagement ratio."""
    return snapshots.select(
        *extra_columns,
        "video_id",
        "title",
        channel_id(),
        channel_title(),
        F.col("published_at").alias("publish_date"),
        *COUNTERS,
        F.col("polled_at").alias("event_timestamp"),
        engagement_ratio().alias("engagement_ratio"),
    )


def filter_identified(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a non-null ``video_id`` and ``polled_at``."""
    return snapshots.filter(all_present("video_id", "polled_at"))


def filter_with_views(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a video ID, poll time and positive view count, added as ``views``.

    A view count of zero means that the count was withheld.
    """
    views = F.col("statistics.view_count")
    return filter_identified(snapshots).filter(views > 0).withColumn("views", views)


def get_latest_arrivals(snapshots: DataFrame) -> DataFrame:
    """Return the most recently received snapshot for each video."""
    return latest_per_group(
        snapshots.filter(all_present("video_id")), ["video_id"], ARRIVAL_ORDER
    )


def get_views_with_age(snapshots: DataFrame) -> DataFrame:
    """Return ``(video_id, polled_at, views)`` rows with ``published`` and ``age`` in hours.

    Uses the earliest publish time in each video's snapshots. Videos without one are dropped.
    """
    valid_snapshots = filter_with_views(snapshots)
    publish_times = (
        valid_snapshots.select("video_id", "published_at")
        .distinct()
        .groupBy("video_id")
        .agg(F.min(read_time("published_at")).alias("published"))
        .filter(all_present("published"))
    )
    joined = lookup_join(
        valid_snapshots.select("video_id", "polled_at", "views", "snapshot_id"),
        checkpoint_rows(publish_times),
        "video_id",
        spread_by="snapshot_id",
    )
    return joined.drop("snapshot_id").withColumn(
        "age", hours_between("published", "polled_at")
    )


def join_channel_counters(snapshots: DataFrame, channels: DataFrame) -> DataFrame:
    """Left join the stored channel counters to each snapshot, filling missing values with 0."""
    counters = {
        "subscriber_count": "subscriber_count",
        "channel_video_count": "video_count",
        "channel_view_count": "view_count",
    }
    joined = lookup_join(
        snapshots.select("snapshot_id", "video_id", channel_id(), channel_title()),
        channels.select("channel_id", F.lit(True).alias("stored"), *counters.values()),
        "channel_id",
        spread_by="snapshot_id",
        how="left",
    )
    return joined.select(
        "snapshot_id",
        "video_id",
        "channel_id",
        "channel_title",
        F.col("stored").isNotNull().alias("channel_known"),
        *(
            F.coalesce(source, F.lit(0)).alias(target)
            for target, source in counters.items()
        ),
    )


def hourly_ingest_lag(snapshots: DataFrame) -> DataFrame:
    """Compute counts and exact quantiles of the poll-to-arrival lag per arrival hour."""
    lag = F.col("lag_us")
    lags = snapshots.select(
        period_start("received_at").alias("arrival_hour"),
        F.col("polled_at").isNull().alias("is_undated"),
        micros_between("polled_at", "received_at").alias("lag_us"),
        "snapshot_id",
    )
    ranked = number_rows(
        lags, ["arrival_hour", "is_undated"], ["lag_us", "snapshot_id"]
    )
    return ranked.groupBy("arrival_hour").agg(
        F.count("*").alias("arrivals"),
        F.count_if("is_undated").alias("undated"),
        F.count_if(lag < 0).alias("ahead"),
        F.count_if(lag > MICROS_PER_HOUR).alias("over_one_hour"),
        nearest_rank(lag, 50).alias("median_lag_us"),
        nearest_rank(lag, 99).alias("p99_lag_us"),
        F.max(lag).alias("max_lag_us"),
    )


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per snapshot, the input format of the window jobs.

    Rows are not filtered or cleaned, so invalid counters can give an engagement ratio outside
    [0, 1].
    """
    return flatten(read_dataset(spark, data_dir, "snapshots"), "snapshot_id")


def enrich_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each snapshot with its channel's counters from ``channels``.

    Unmatched snapshots are kept: ``channel_known`` distinguishes a real zero from a missing
    channel. The channel title comes from the snapshot.
    """
    return join_channel_counters(
        read_dataset(spark, data_dir, "snapshots"),
        read_dataset(spark, data_dir, "channels"),
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between poll time and arrival time for each arrival hour.

    ``ahead`` counts snapshots that arrived before their poll time, which indicates clock skew.
    ``over_one_hour`` counts those that the hourly streams may drop as late data.
    """
    return hourly_ingest_lag(read_dataset(spark, data_dir, "snapshots"))
