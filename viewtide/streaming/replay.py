"""Replay a stored feed in arrival order, stopping and restarting the consumer at given cutoffs.

This simulates an outage on real data, showing that a restart neither loses nor duplicates rows, and
which rows a given watermark delay would drop. Each replay uses a new subfolder of ``out_dir``,
isolated from any live tables there.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import defaults
from viewtide.functions.times import Instant, as_instant
from viewtide.plans import windows
from viewtide.plans.collection import COLLECTED
from viewtide.plans.snapshots import flatten
from viewtide.session import resolve_output_folder
from viewtide.sources.datasets import read_dataset, stream_dataset
from viewtide.sources.deliveries import create_dataset, append_once
from viewtide.sources.layouts import open_table
from viewtide.sources.topics import RAW_TOPIC, open_topics
from viewtide.streaming.collector import read_recorded_polls, run_collector
from viewtide.streaming.runner import (
    await_streams,
    get_checkpoint_dir,
    start_stream,
    stream_to_table,
)
from viewtide.streaming.store import run_store_stream


def replay_feed(
    feed: DataFrame, arrival_col: str, stops: Sequence[Instant], path: str
) -> Iterator[int]:
    """Write the feed to a new folder in batches split at ``stops``, yielding each batch number."""
    bounds = [None, *sorted(map(as_instant, stops)), None]
    for batch_no, (start, end) in enumerate(pairwise(bounds), 1):
        batch = feed.filter(F.col(arrival_col) >= start) if start else feed
        batch = batch.filter(F.col(arrival_col) < end) if end else batch
        batch.write.parquet(path, mode="append" if start else "errorifexists")
        yield batch_no


def update_watermarked_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    lateness: str = defaults.ALLOWED_LATENESS,
) -> DataFrame:
    """Update ``watermarked_windows`` with the snapshots available in ``data_dir``, then stop.

    A row is dropped if its hour ended at least ``lateness`` before the latest poll of earlier runs.
    """
    readings = flatten(stream_dataset(spark, data_dir, "snapshots"))
    hourly_metrics = windows.video_hours(
        windows.with_watermark(readings, lateness), ["video_id"]
    )
    table = open_table(spark, out_dir, "watermarked_windows")
    updates = hourly_metrics.select(*table.schema.names)
    return stream_to_table(
        updates, table, write_batch=table.upsert, stateful_mode="update"
    )


def stream_late_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stops: Sequence[Instant] = defaults.WINDOW_CUTOFFS,
    lateness: str = defaults.ALLOWED_LATENESS,
) -> DataFrame:
    """Simulate outages of the hourly aggregation: replay snapshots, stopping at each of ``stops``.

    Returns the hourly aggregates per video. Rows that arrived after the watermark closed their
    window are excluded; open windows keep their state across restarts.
    """
    out_dir = f"{resolve_output_folder(spark, out_dir)}/window_replay"
    snapshots = read_dataset(spark, data_dir, "snapshots")
    snapshots = snapshots.select("received_at", "video_id", "polled_at", "statistics")
    landing_dir = f"{out_dir}/landing"
    for _ in replay_feed(
        snapshots, "received_at", stops, f"{landing_dir}/snapshots.parquet"
    ):
        result = update_watermarked_windows(spark, landing_dir, out_dir, lateness)
    return result


def store_stream_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stops: Sequence[Instant] = defaults.STORE_CUTOFFS,
) -> DataFrame:
    """Simulate outages of the store stream: replay the raw topic, stopping at each of ``stops``.

    The tables start empty. Returns each video's history row count and current state, which match
    those of an uninterrupted run.
    """
    out_dir = f"{resolve_output_folder(spark, out_dir)}/store_replay"
    records = open_topics(spark, data_dir).read([RAW_TOPIC])
    landing_dir = f"{out_dir}/landing"
    for _ in replay_feed(
        records, "appended_at", stops, f"{landing_dir}/topic_records.parquet"
    ):
        run_store_stream(open_topics(spark, landing_dir), landing_dir, out_dir)

    history = open_table(spark, out_dir, "video_history").read()
    videos = open_table(spark, out_dir, "videos").read()
    return (
        history.groupBy("video_id")
        .agg(F.count("*").alias("history_rows"))
        .join(videos, "video_id", "left")
        .select(
            "video_id",
            "history_rows",
            "title",
            "statistics.view_count",
            F.col("last_updated_text").alias("last_updated"),
        )
    )


def collect_new_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    videos_until: Instant = defaults.VIDEO_RESPONSES_CUTOFF,
    channels_until: Instant = defaults.CHANNEL_RESPONSES_CUTOFF,
) -> DataFrame:
    """Run the collector twice, with the channel responses lagging behind in the first run.

    The first run processes responses fetched before each endpoint's cutoff, the second the rest.
    Returns each poll's outcome (published, failed or waiting) and the run that finalized it.
    Calling again with the same ``out_dir`` resumes with the responses that have arrived since.
    """
    out_dir = f"{resolve_output_folder(spark, out_dir)}/collector_replay"
    create_dataset(spark, landing_dir := f"{out_dir}/landing", "api_responses")

    def append_to_landing(batch: DataFrame, label: str) -> None:
        append_once(spark, landing_dir, "api_responses", lambda _: batch, label)

    responses = stream_dataset(spark, data_dir, "api_responses", paced=True)
    cutoff = F.when(F.col("endpoint") == "videos", as_instant(videos_until))
    is_early = F.col("fetched_at") < cutoff.otherwise(as_instant(channels_until))
    for stream_name, df in {
        "early": responses.filter(is_early),
        "rest": responses.filter(~is_early),
    }.items():
        await_streams(
            [
                start_stream(
                    df, get_checkpoint_dir(out_dir, stream_name), append_to_landing
                )
            ]
        )
        run_collector(spark, landing_dir, out_dir)

    final_outcome = F.when(F.col("outcome") == COLLECTED, "published").otherwise(
        "failed"
    )
    outcome = F.when(F.isnull("run_no"), "waiting").otherwise(final_outcome)
    return read_recorded_polls(spark, out_dir).select(
        "poll_id", "run_no", outcome.alias("outcome")
    )
