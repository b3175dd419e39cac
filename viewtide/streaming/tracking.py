"""Tables maintained incrementally from the snapshot stream, accepting arbitrarily late data.

These streams have no watermark, so they drop no late rows, and results are independent of batch
boundaries, arrival order and restarts. Their RocksDB state grows with the table, but each batch
reads and writes only its own keys.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.metrics import counter_delta
from viewtide.functions.times import add_hours, period_start, utc_date
from viewtide.operators.ranking import prefilter_latest_candidates, latest_per_group
from viewtide.plans import windows
from viewtide.plans.snapshots import COUNTERS, channel_id, flatten, filter_identified
from viewtide.session import cached, resolve_output_folder
from viewtide.sources.datasets import find_dataset, stream_dataset
from viewtide.sources.layouts import open_table
from viewtide.streaming.runner import stream_to_table

VIEW_MILESTONES = tuple(10**power for power in range(3, 10))
SLIDING_WINDOW_HOURS = 3
SESSION_GAP_HOURS = 1


def aggregate_sliding_windows(
    readings: DataFrame, window_hours: int = SLIDING_WINDOW_HOURS
) -> DataFrame:
    """Aggregate metrics per video over sliding windows of ``window_hours`` with a one-hour slide."""
    exploded = readings.withColumn(
        "shift", F.explode(F.lit(list(range(1 - window_hours, 1))))
    )
    shifted = exploded.withColumn(
        "event_timestamp", add_hours("event_timestamp", F.col("shift"))
    )
    metrics = windows.with_derived_metrics(
        windows.hourly_summaries(shifted, ["video_id"]), window_hours
    )
    return metrics.withColumns(
        {
            "window_end": add_hours("window_start", window_hours),
            "window_date": utc_date("window_start"),
        }
    )


def build_hourly_segments(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one segment per video and clock hour, too short for a session gap."""
    segments = readings.groupBy(
        "video_id", period_start("polled_at").alias("hour")
    ).agg(
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.count("*").alias("data_points"),
        F.min("view_count").alias("least_views"),
        F.max("view_count").alias("most_views"),
    )
    return segments.drop("hour")


def find_candidate_sessions(segments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the stored sessions that may merge with new segments, pruning earlier dates."""
    time_ranges = segments.groupBy(F.col("video_id").alias("polled_video")).agg(
        add_hours(F.min("first_polled_at"), -SESSION_GAP_HOURS).alias("since"),
        add_hours(F.max("last_polled_at"), SESSION_GAP_HOURS).alias("until"),
    )
    min_epoch_day = F.lit(
        time_ranges.agg(F.unix_date(utc_date(F.min("since")))).first()[0]
    )
    recent_sessions = sessions.filter(
        F.col("end_date") >= F.date_from_unix_date(min_epoch_day)
    )
    overlap_condition = [
        F.col("video_id") == F.col("polled_video"),
        F.col("last_polled_at") >= F.col("since"),
        F.col("first_polled_at") <= F.col("until"),
    ]
    return recent_sessions.join(time_ranges, overlap_condition, "left_semi").select(
        *segments.columns
    )


def merge_sessions(segments: DataFrame, stored_sessions: DataFrame) -> DataFrame:
    """Merge each video's new segments and stored sessions at most ``SESSION_GAP_HOURS`` apart.

    A video's sessions are keyed by last poll time. When a stored session's end moves later, a
    tombstone with the old key and null ``data_points`` is also returned, to delete the old row.
    """
    video_window = Window.partitionBy("video_id").orderBy(
        "first_polled_at", "last_polled_at"
    )
    previous_end = F.max("last_polled_at").over(
        video_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_polled_at") > add_hours(
        previous_end, SESSION_GAP_HOURS
    )
    stored_sessions = stored_sessions.withColumn("stored_end", F.col("last_polled_at"))
    sessions = (
        segments.unionByName(stored_sessions, allowMissingColumns=True)
        .withColumn("is_break", is_new_session)
        .withColumn("session_no", F.count_if("is_break").over(video_window))
        .groupBy("video_id", "session_no")
        .agg(
            *(F.min(name).alias(name) for name in ("first_polled_at", "least_views")),
            F.max("most_views").alias("most_views"),
            F.sum("data_points").alias("polls"),
            F.max("last_polled_at").alias("end"),
            F.collect_set("stored_end").alias("stored_ends"),
        )
        .withColumn(
            "last_polled_at", F.explode(F.array_union("stored_ends", F.array("end")))
        )
    )
    return sessions.withColumns(
        {
            "data_points": F.when(
                F.col("last_polled_at") == F.col("end"), F.col("polls")
            ),
            "views_growth": counter_delta("least_views", "most_views"),
            "end_date": utc_date("last_polled_at"),
        }
    )


def detect_new_milestones(
    readings: DataFrame, milestones: Sequence[int] = VIEW_MILESTONES
) -> DataFrame:
    """Return each video's earliest reading at or above each milestone, if it is in this batch.

    In a stream, ``current_timestamp()`` is the batch timestamp, which is stable across retries.
    """
    views = F.col("view_count")
    batch_timestamp = F.current_timestamp()
    # Order by poll time, then view count descending. A numeric key, unlike a struct, avoids a sort.
    ordering_key = F.unix_micros("polled_at") * F.lit(Decimal(2**63)) - views
    return (
        readings.withColumn(
            "milestone", F.explode(F.lit(list(milestones)).cast("array<bigint>"))
        )
        .filter(views >= F.col("milestone"))
        .withColumns({"order": ordering_key, "batch": batch_timestamp})
        .groupBy("video_id", "milestone")
        .agg(
            F.min("polled_at").alias("reached_at"),
            *(F.min_by(name, "order").alias(name) for name in ("view_count", "batch")),
        )
        .filter(F.col("batch") == batch_timestamp)
        .drop("batch")
    )


def _read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_identified(stream_dataset(spark, data_dir, "snapshots", paced=True))


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the stream of readings and append it to ``distinct_readings``.

    Readings are duplicates if video, poll time, views, likes and comments all match. Duplicates are
    detected no matter how late they arrive.
    """
    table = open_table(
        spark, resolve_output_folder(spark, out_dir), "distinct_readings"
    )
    readings = _read_snapshot_stream(spark, data_dir).select(
        "video_id", "polled_at", *COUNTERS
    )
    deduplicated = readings.dropDuplicates().withColumn(
        "poll_date", utc_date("polled_at")
    )
    return stream_to_table(deduplicated, table, every, stateful_mode="append").drop(
        "poll_date"
    )


def stream_newest_video_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each video's latest snapshot by poll time into ``newest_videos``.

    The table starts as a copy of ``videos``. Ties are broken by the highest ``snapshot_id``, with
    copied rows ranked last.
    """
    table = open_table(spark, resolve_output_folder(spark, out_dir), "newest_videos")
    table.create_if_absent(find_dataset(spark, data_dir, "videos"))
    videos = _read_snapshot_stream(spark, data_dir).withColumnRenamed(
        "polled_at", "last_updated"
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        candidates = prefilter_latest_candidates(batch, table.key, table.precedence)
        table.upsert(latest_per_group(candidates, table.key, table.precedence), label)

    latest_videos = stream_to_table(videos, table, every, write_batch)
    return latest_videos.select(
        "video_id", "title", channel_id(), *COUNTERS, "last_updated"
    )


def stream_sliding_growth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``sliding_growth``: video metrics over three-hour windows with a one-hour slide.

    Overlapping windows smooth out bursty polling.
    """
    table = open_table(spark, resolve_output_folder(spark, out_dir), "sliding_growth")
    updates = aggregate_sliding_windows(
        flatten(_read_snapshot_stream(spark, data_dir))
    ).select(*table.schema.names)
    return stream_to_table(updates, table, every, table.upsert, "update").drop(
        "window_date"
    )


def stream_tracking_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each video's polls into ``tracking_sessions``, splitting on gaps over an hour.

    Gaps between sessions are periods when the video was not tracked. The table includes open
    sessions, and a late row that bridges two sessions merges them. Spark's session windows would
    not emit open sessions, so the table itself serves as the state.
    """
    table = open_table(
        spark, resolve_output_folder(spark, out_dir), "tracking_sessions"
    )
    readings = _read_snapshot_stream(spark, data_dir).select(
        "video_id", "polled_at", "statistics.view_count"
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(build_hourly_segments(batch)) as segments:
            table.upsert(
                merge_sessions(
                    segments, find_candidate_sessions(segments, table.read())
                ),
                label,
            )

    return stream_to_table(readings, table, every, write_batch).drop(
        "least_views", "most_views", "end_date"
    )


def stream_view_milestones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``view_milestones``: the first poll at which a video had 1,000 views, 10,000, etc.

    Each milestone has one row per video, even if the view count later drops. A late snapshot can
    move its timestamp earlier.
    """
    table = open_table(spark, resolve_output_folder(spark, out_dir), "view_milestones")
    readings = _read_snapshot_stream(spark, data_dir).select(
        "video_id", "polled_at", "statistics.view_count"
    )
    return stream_to_table(
        detect_new_milestones(readings), table, every, table.upsert, "update"
    )
