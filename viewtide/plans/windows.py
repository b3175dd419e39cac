"""Windowed growth and engagement aggregations shared by batch and streaming jobs.

A video's snapshots are first reduced to a *summary*, a partial aggregate of min and max counters,
sums and counts. Summaries are mergeable, so longer and sliding windows are rolled up from hourly
summaries rather than from raw snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.columns import all_present
from viewtide.functions.metrics import counter_delta, document_id
from viewtide.functions.times import add_hours, period_start, time_text
from viewtide.plans.history import TRACKED_COUNTERS
from viewtide.plans.snapshots import ARRIVAL_ORDER, flatten
from viewtide.sources.datasets import read_dataset

VIDEO_GROUP = tuple(schemas.VIDEO_LABELS.names)
CHANNEL_GROUP = tuple(schemas.CHANNEL_LABELS.names)
LAST_ARRIVAL_COLUMN = "last_arrival"

_OPEN_HOUR_COLUMN = "open_hour"


def with_watermark(
    snapshots: DataFrame, delay: str, arrival: str | None = None
) -> DataFrame:
    """Add a watermark that finalizes an hourly window once event time is ``delay`` past its end.

    If ``arrival`` names an arrival time column, a snapshot cannot advance the watermark beyond its
    arrival time. This stops a far-future event time from closing all other windows.

    Spark's initial watermark is the Unix epoch, which would drop earlier timestamps, such as those
    from an unset clock, even in a backlog. They are clamped to the epoch for watermarking only.
    """
    event_time = F.greatest("event_timestamp", F.timestamp_seconds(F.lit(0)))
    watermark_time = F.least(event_time, arrival) if arrival else event_time
    df = snapshots.withColumn("clock", watermark_time).withWatermark("clock", delay)
    # Copy the watermark metadata from ``clock`` so the watermark applies to the poll time windows.
    df = df.select(
        "*", event_time.alias("polled", metadata=df.schema["clock"].metadata)
    )
    return df.drop("clock").withColumn(_OPEN_HOUR_COLUMN, F.window("polled", "1 hour"))


def with_arrival(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshots and add ``last_arrival``, which hourly aggregations carry through."""
    return flatten(
        snapshots.withColumn(LAST_ARRIVAL_COLUMN, F.struct(*ARRIVAL_ORDER)),
        LAST_ARRIVAL_COLUMN,
    )


def hourly_summaries(
    snapshots: DataFrame, group_keys: Sequence[str] = VIDEO_GROUP
) -> DataFrame:
    """Summarize flattened snapshots by clock hour and ``group_keys``, dropping null event times."""
    return _aggregate_by_window(
        snapshots,
        group_keys,
        *(
            F.min(counter).alias(f"least_{name}")
            for name, counter in TRACKED_COUNTERS.items()
        ),
        *(
            F.max(counter).alias(f"total_{name}")
            for name, counter in TRACKED_COUNTERS.items()
        ),
        F.sum("engagement_ratio").alias("ratio_sum"),
        F.count("engagement_ratio").alias("ratio_count"),
        F.count("video_id").alias("data_points"),
    )


def combine_summaries() -> list[Column]:
    """Return the aggregate expressions that merge several summaries into one."""
    return [
        *(F.min(f"least_{name}").alias(f"least_{name}") for name in TRACKED_COUNTERS),
        *(F.max(f"total_{name}").alias(f"total_{name}") for name in TRACKED_COUNTERS),
        *(
            F.sum(name).alias(name)
            for name in ("ratio_sum", "ratio_count", "data_points")
        ),
    ]


def with_derived_metrics(summaries: DataFrame, hours: Column | int = 1) -> DataFrame:
    """Add each counter's ``*_growth`` and ``*_per_hour``, and the ``engagement_rate``."""
    deltas = {
        name: counter_delta(f"least_{name}", f"total_{name}")
        for name in TRACKED_COUNTERS
    }
    return summaries.withColumns(
        {
            **{f"{name}_growth": delta for name, delta in deltas.items()},
            **{f"{name}_per_hour": delta / hours for name, delta in deltas.items()},
            "engagement_rate": F.try_divide("ratio_sum", "ratio_count"),
        }
    )


def video_hours(
    snapshots: DataFrame, group_keys: Sequence[str] = VIDEO_GROUP
) -> DataFrame:
    """Compute hourly growth and engagement per video. A retitled video has one row per title."""
    return with_derived_metrics(hourly_summaries(snapshots, group_keys))


def channel_hours(snapshots: DataFrame, hours: int = 1) -> DataFrame:
    """Average counters per window, channel and publish date. ``video_count`` counts snapshots."""
    return _aggregate_by_window(
        snapshots,
        CHANNEL_GROUP,
        F.avg("engagement_ratio").alias("avg_engagement"),
        F.avg("like_count").alias("avg_likes"),
        F.avg("view_count").alias("avg_views"),
        F.avg("comment_count").alias("avg_comments"),
        F.count("video_id").alias("video_count"),
        hours=hours,
    )


def to_video_entries(hours: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert hourly video metrics to ``video_analytics`` index entries with a write time."""
    rates = {
        f"{name}_growth_rate": F.col(f"{name}_per_hour") for name in TRACKED_COUNTERS
    }
    entries = _to_index_entries(hours.withColumns(rates), "video_id")
    return entries.select(*schemas.VIDEO_ANALYTICS.names, *extra_columns)


def to_channel_entries(hours: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert hourly channel metrics to ``channel_analytics`` index entries with a write time."""
    return _to_index_entries(hours, "channel_id").select(
        *schemas.CHANNEL_ANALYTICS.names, *extra_columns
    )


def _aggregate_by_window(
    snapshots: DataFrame, group_keys: Sequence[str], *aggregates: Column, hours: int = 1
) -> DataFrame:
    start = period_start("event_timestamp", hours).alias("window_start")
    watermark_keys = (
        [_OPEN_HOUR_COLUMN] if _OPEN_HOUR_COLUMN in snapshots.columns else []
    )
    if LAST_ARRIVAL_COLUMN in snapshots.columns:
        aggregates = (
            *aggregates,
            F.max(LAST_ARRIVAL_COLUMN).alias(LAST_ARRIVAL_COLUMN),
        )
    valid_df = snapshots.filter(all_present("event_timestamp"))
    metrics = (
        valid_df.groupBy(*watermark_keys, start, *group_keys)
        .agg(*aggregates)
        .drop(_OPEN_HOUR_COLUMN)
    )
    end = add_hours("window_start", hours).alias("window_end")
    return metrics.select("window_start", end, *metrics.columns[1:])


def _to_index_entries(hours: DataFrame, id_column: str) -> DataFrame:
    doc_id = document_id(id_column, time_text("window_start"))
    return hours.withColumns({"doc_id": doc_id, "written_at": F.current_timestamp()})


def video_window_metrics(
    spark: SparkSession, data_dir: str, window_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute the hourly stream's video metrics in batch mode, for several window sizes.

    Returns one row per size, window and video; sizes that divide a day align with UTC midnight. A
    change of title, channel or publish date within a window produces a separate row.
    """
    if not window_hours or min(window_hours) < 1:
        raise ValueError("window sizes must be whole hours, at least one")
    hourly = hourly_summaries(flatten(read_dataset(spark, data_dir, "snapshots")))
    size = F.col("window_hours")
    # Repartition by video before exploding, so hourly rows are shuffled once, not once per size.
    windows = (
        hourly.repartition(*VIDEO_GROUP)
        .withColumn("window_hours", F.explode(F.lit(sorted(set(window_hours)))))
        .groupBy(
            size, period_start("window_start", size).alias("window_start"), *VIDEO_GROUP
        )
        .agg(*combine_summaries())
    )
    return with_derived_metrics(windows, size).select(
        size,
        "window_start",
        *VIDEO_GROUP,
        *(f"total_{name}" for name in TRACKED_COUNTERS),
        *(f"{name}_growth" for name in TRACKED_COUNTERS),
        *(f"{name}_per_hour" for name in TRACKED_COUNTERS),
        "engagement_rate",
        "data_points",
    )


def channel_hourly(spark: SparkSession, data_dir: str, hours: int = 1) -> DataFrame:
    """Compute the hourly stream's channel averages in batch mode, without dropping late data.

    Returns one row per window, channel, channel title and publish date.
    """
    return channel_hours(flatten(read_dataset(spark, data_dir, "snapshots")), hours)


def channel_hourly_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly channel metrics with equal weight per video rather than per snapshot.

    In ``channel_hourly``, a live video polled every minute dominates the averages. This job
    aggregates per video first, so each counts once, and returns one row per channel and hour.
    """
    group_keys = ("channel_id", "video_id")
    snapshots = flatten(read_dataset(spark, data_dir, "snapshots")).filter(
        all_present(*group_keys)
    )
    return (
        video_hours(snapshots, group_keys)
        .groupBy("channel_id", "window_start")
        .agg(
            F.count("*").alias("distinct_videos"),
            F.sum("data_points").alias("data_points"),
            F.avg("total_views").alias("avg_views"),
            F.try_sum("views_growth").alias("views_growth"),
            F.avg("engagement_rate").alias("avg_engagement"),
        )
    )
