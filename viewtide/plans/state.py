"""Current-state tables: one row per video or channel, from its most recently received snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.columns import all_present
from viewtide.functions.metrics import counter_delta
from viewtide.operators.ranking import prefilter_latest_candidates, latest_per_group
from viewtide.plans.snapshots import (
    ARRIVAL_ORDER,
    COUNTERS,
    channel_id,
    filter_identified,
)
from viewtide.session import resolve_output_folder
from viewtide.sources.datasets import find_dataset, read_dataset
from viewtide.sources.layouts import ARRIVAL, open_table


def current_videos(snapshots: DataFrame) -> DataFrame:
    """Return the most recently received row per video for the ``videos`` table.

    ``snapshots`` must include the arrival columns and the ``timestamp`` string.
    """
    videos = snapshots.filter(all_present("video_id")).select(
        *schemas.VIDEO_DETAILS.names,
        F.col("polled_at").alias("last_updated"),
        F.col("timestamp").alias("last_updated_text"),
        *ARRIVAL.names,
    )
    candidates = prefilter_latest_candidates(videos, ["video_id"], ARRIVAL.names)
    return latest_per_group(candidates, ["video_id"], ARRIVAL.names)


def current_channels(snapshots: DataFrame) -> DataFrame:
    """Return the most recently received row per channel for the ``channels`` table.

    ``snapshots`` must include the arrival columns.
    """
    channels = snapshots.filter(all_present("channel_info.id")).select(
        channel_id(),
        *(
            f"channel_info.{name}"
            for name in ("title", *schemas.CHANNEL_COUNTERS.names)
        ),
        F.col("polled_at").alias("last_updated"),
        *ARRIVAL.names,
    )
    return latest_per_group(channels, ["channel_id"], ARRIVAL.names)


def with_arrival_columns(snapshots: DataFrame) -> DataFrame:
    """Add arrival columns to decoded snapshots, matching those topic records get from the log."""
    return snapshots.withColumns(
        {
            "arrived_at": F.col("received_at"),
            "arrival_shard": F.lit(0),
            "arrival_no": F.col("snapshot_id"),
            "timestamp": F.lit(None).cast("string"),
        }
    )


def find_stale_videos(snapshots: DataFrame) -> DataFrame:
    """Find videos whose last received snapshot was polled before their most recently polled one."""
    snapshot = F.struct("polled_at", "snapshot_id", "statistics.view_count")
    latest = (
        filter_identified(snapshots)
        .groupBy("video_id")
        .agg(
            F.max_by(snapshot, F.struct(*ARRIVAL_ORDER)).alias("stored"),
            F.max(snapshot).alias("newest"),
        )
    )
    return latest.filter(F.col("stored.polled_at") < F.col("newest.polled_at")).select(
        "video_id",
        F.col("stored.snapshot_id").alias("stored_snapshot_id"),
        F.col("stored.polled_at").alias("stored_polled_at"),
        F.col("newest.snapshot_id").alias("newest_snapshot_id"),
        F.col("newest.polled_at").alias("newest_polled_at"),
        counter_delta("stored.view_count", "newest.view_count").alias("views_behind"),
    )


def upsert_videos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of snapshots into the ``videos`` table.

    A video's last received snapshot overwrites its whole row, including with nulls, even if it was
    polled earlier. Returns the table's main columns; ``outcome`` is inserted, updated or kept.
    """
    table = open_table(spark, resolve_output_folder(spark, out_dir), "videos")
    snapshots = with_arrival_columns(read_dataset(spark, data_dir, "snapshots"))
    return table.merge(
        current_videos(snapshots), find_dataset(spark, data_dir, "videos")
    ).select(
        "video_id",
        "title",
        channel_id(),
        "published_at",
        "category_id",
        "duration_seconds",
        *COUNTERS,
        "last_updated",
        "outcome",
    )


def upsert_channels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the channel data embedded in snapshots into the ``channels`` table.

    Uses the same merge rule and ``outcome`` values as ``upsert_videos``. Snapshots without a video
    ID are included.
    """
    table = open_table(spark, resolve_output_folder(spark, out_dir), "channels")
    snapshots = with_arrival_columns(read_dataset(spark, data_dir, "snapshots"))
    merged = table.merge(
        current_channels(snapshots), find_dataset(spark, data_dir, "channels")
    )
    return merged.select(*schemas.CHANNELS.names, "outcome")


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report videos that a last-write-wins upsert leaves stale because of out-of-order snapshots.

    ``views_behind`` is the most recently polled view count minus the one that would be stored.
    """
    return find_stale_videos(read_dataset(spark, data_dir, "snapshots"))
