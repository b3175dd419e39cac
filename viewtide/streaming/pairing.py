"""Stream-stream join of video and channel API responses on poll ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import defaults, schemas
from viewtide.functions.numbers import read_count
from viewtide.functions.times import micros_between
from viewtide.operators.joins import lookup_join
from viewtide.plans.collection import parse_response_items
from viewtide.session import resolve_output_folder, checkpoint_rows
from viewtide.sources.datasets import read_dataset, stream_dataset
from viewtide.sources.layouts import open_table
from viewtide.sources.tables import Table
from viewtide.streaming.runner import stream_to_table

MAX_WAIT_SECONDS = 60

# Values of the origin column: whether the stream or the batch reconciliation wrote the row.
_STREAMED, _SETTLED = "streamed", "settled"


def join_responses(
    responses: DataFrame, lateness: str = defaults.ALLOWED_LATENESS
) -> DataFrame:
    """Left join each video response to its poll's channel response within ``MAX_WAIT_SECONDS``.

    On a stream, the time bound and watermarks let Spark evict state once no match can arrive.
    """
    statistics = F.get(parse_response_items(schemas.CHANNEL_ITEM), 0)["statistics"]
    videos = responses.filter(F.col("endpoint") == "videos").select(
        "poll_id",
        F.col("resource_id").alias("video_id"),
        F.col("fetched_at").alias("polled_at"),
    )
    channels = responses.filter(F.col("endpoint") == "channels").select(
        F.col("poll_id").alias("answered_poll"),
        F.col("resource_id").alias("channel_id"),
        F.col("fetched_at").alias("answered_at"),
        read_count(statistics["subscriberCount"]).alias("subscriber_count"),
    )
    deadline = F.col("polled_at") + F.expr(f"INTERVAL {MAX_WAIT_SECONDS} SECONDS")
    within_deadline = F.col("answered_at").between(F.col("polled_at"), deadline)
    joined = videos.withWatermark("polled_at", lateness).join(
        channels.withWatermark("answered_at", lateness),
        (F.col("poll_id") == F.col("answered_poll")) & within_deadline,
        "left",
    )
    wait_us = micros_between("polled_at", "answered_at").alias("wait_us")
    return joined.select(*videos.columns, "channel_id", wait_us, "subscriber_count")


def reconcile_late_responses(responses: DataFrame, table: Table) -> DataFrame:
    """Backfill finalized rows that the stream dropped as late, and return the pending rows.

    A row is finalized if it is matched, or was polled no later than the latest unmatched row
    already written to the table.
    """
    existing = table.read()
    video_polls = responses.filter(F.col("endpoint") == "videos").select("poll_id")
    missing_polls = checkpoint_rows(
        video_polls.join(existing, "poll_id", "left_anti").distinct()
    )
    joined = checkpoint_rows(
        join_responses(
            lookup_join(responses, missing_polls, "poll_id", spread_by="endpoint")
        )
    )

    is_unmatched = F.isnull("wait_us")
    polled_at_us = F.unix_micros("polled_at")
    cutoff_us = existing.filter(is_unmatched).agg(F.max(polled_at_us)).first()[0]
    is_pending = (
        is_unmatched if cutoff_us is None else is_unmatched & (polled_at_us > cutoff_us)
    )
    if not (finalized := joined.filter(~is_pending)).isEmpty():
        table.append(finalized.withColumn("origin", F.lit(_SETTLED)))
    return joined.filter(is_pending)


def stream_channel_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = defaults.ALLOWED_LATENESS,
    every: str | None = None,
) -> DataFrame:
    """Join the video and channel response streams by poll, and append to ``paired_answers``.

    A video response is appended once it is matched, or with nulls once its one-minute join window
    expires. Responses still pending when a run ends are returned as unmatched but not stored, so
    they can be matched in the next run.
    """
    table = open_table(spark, resolve_output_folder(spark, out_dir), "paired_answers")
    reconciled = table.read().filter(F.col("origin") == _SETTLED)

    def write_batch(batch: DataFrame, label: str) -> None:
        new_rows = batch.join(reconciled, "poll_id", "left_anti")
        table.append(new_rows.withColumn("origin", F.lit(_STREAMED)), label)

    joined = join_responses(stream_dataset(spark, data_dir, "api_responses"), lateness)
    stream_to_table(joined, table, every, write_batch, stateful_mode="append")
    pending = reconcile_late_responses(
        read_dataset(spark, data_dir, "api_responses"), table
    )
    return table.read().drop("origin").unionByName(pending)
