"""Incremental collection: each API response is read once and each snapshot is published once.

A poll is *closed* when both its responses have arrived or its video response is unusable. Closed
polls, including failed ones, are appended to ``polls``. Responses of open polls are buffered in
``waiting_answers`` and reprocessed with the next batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.joins import lookup_join
from viewtide.plans.collection import COLLECTED, classify_polls
from viewtide.plans.messages import encode_snapshots
from viewtide.session import resolve_output_folder, checkpoint_rows, run_together
from viewtide.sources.datasets import (
    read_dataset,
    source_id,
    repartition_small_scan,
    stream_dataset,
)
from viewtide.sources.deliveries import create_dataset
from viewtide.sources.layouts import open_table
from viewtide.sources.topics import SNAPSHOT_TOPICS, open_topics
from viewtide.streaming.runner import (
    await_streams,
    counted_run,
    get_checkpoint_dir,
    start_stream,
)

ENDPOINTS = ("videos", "channels")


def run_collector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    brokers: str | None = None,
    every: str | None = None,
) -> None:
    """Process the ``api_responses`` files not yet read by a run with the same ``out_dir``."""
    polls, pending = (
        open_table(spark, out_dir, name) for name in ("polls", "waiting_answers")
    )
    topics = open_topics(spark, out_dir, brokers)
    if not brokers:
        create_dataset(spark, out_dir, "topic_records")

    def process_batch(run_no: int, batch: DataFrame, label: str) -> None:
        responses = batch.unionByName(pending.read())
        classified = (
            classify_polls(responses)
            .filter("closed")
            .withColumn("run_no", F.lit(run_no))
        )
        existing_ids = polls.read().select("poll_id")
        if polls.exists():
            # Poll ids increase over time, so this filter lets Parquet skip nearly all older files.
            bounds = responses.agg(F.min("poll_id"), F.max("poll_id")).first()
            existing_ids = existing_ids.filter(F.col("poll_id").between(*bounds))
        closed_polls = polls.append(
            classified.join(existing_ids, "poll_id", "left_anti"), label
        )

        def update_pending() -> None:
            closed_ids = existing_ids.union(closed_polls.select("poll_id"))
            open_ids = checkpoint_rows(responses.select("poll_id").subtract(closed_ids))
            unmatched = lookup_join(
                responses, open_ids, "poll_id", spread_by="endpoint"
            )
            pending.replace(unmatched.dropDuplicates(["poll_id", "endpoint"]))

        messages = encode_snapshots(closed_polls.filter(F.col("outcome") == COLLECTED))
        run_together(
            spark,
            lambda: topics.publish(messages, SNAPSHOT_TOPICS, label),
            update_pending,
        )

    stream = stream_dataset(spark, data_dir, "api_responses", paced=True)
    stream = stream.filter(F.col("endpoint").isin(*ENDPOINTS))
    stream = repartition_small_scan(
        stream, read_dataset(spark, data_dir, "api_responses"), by="poll_id"
    )
    with counted_run(
        spark, checkpoint_root := get_checkpoint_dir(out_dir, "polls")
    ) as run_no:
        checkpoint_dir = (
            f"{checkpoint_root}/{source_id(spark, data_dir, 'api_responses')}"
        )
        await_streams(
            [
                start_stream(
                    stream, checkpoint_dir, partial(process_batch, run_no), every
                )
            ]
        )


def read_recorded_polls(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return all recorded polls. Open ones have no ``run_no`` and a provisional failure reason."""
    closed_polls = open_table(spark, out_dir, "polls").read()
    open_polls = classify_polls(open_table(spark, out_dir, "waiting_answers").read())
    return closed_polls.unionByName(open_polls.drop("closed"), allowMissingColumns=True)


def collect_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brokers: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build a snapshot from every valid poll and publish it to the raw and processing topics.

    Each run reads only new responses. Returns the main fields of all snapshots so far, keyed by
    ``poll_id``. A retry after a crash writes no duplicates to a file-backed log, but Kafka may
    receive the retried batch again.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    run_collector(spark, data_dir, out_dir, brokers, every)
    snapshots = (
        open_table(spark, out_dir, "polls").read().filter(F.col("outcome") == COLLECTED)
    )
    return snapshots.select(
        "poll_id",
        "video_id",
        "polled_at",
        "url",
        "title",
        F.col("channel_info.id").alias("channel_id"),
        F.col("channel_info.title").alias("channel_title"),
        "published_at",
        "duration_seconds",
        "statistics.*",
        "channel_info.subscriber_count",
        F.col("channel_info.video_count").alias("channel_video_count"),
        F.col("channel_info.view_count").alias("channel_view_count"),
    )
