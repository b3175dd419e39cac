"""Topic consumers that store videos, channels and readings, or dump messages for inspection."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.columns import all_present, all_true, evaluate_once
from viewtide.functions.metrics import total
from viewtide.functions.payloads import is_json, parse_json_object, utf8_text
from viewtide.functions.times import read_time
from viewtide.plans.history import history_rows
from viewtide.plans.state import current_channels, current_videos
from viewtide.session import cached, resolve_output_folder, run_together
from viewtide.sources.datasets import working_copy
from viewtide.sources.layouts import STORE_TARGETS, open_table
from viewtide.sources.tables import Table
from viewtide.sources.topics import BROKER_TOPICS, RAW_TOPIC, Topics, open_topics
from viewtide.streaming.runner import (
    await_streams,
    get_checkpoint_dir,
    start_stream,
    stream_to_table,
)


def route_records(records: DataFrame) -> DataFrame:
    """Parse records into snapshots with arrival metadata and a validity flag per target in ``fits``.

    A target's required fields must be present and non-null, regardless of type. Parsing turns a
    type mismatch into null, so the few messages with a null are reparsed with an all-string schema.
    """
    message_fields = schemas.MESSAGE.names
    channel_fields = schemas.CHANNEL_INFO.names
    message = F.col("message")
    payload_text = utf8_text("payload")
    is_complete = all_present(
        *(message[name] for name in message_fields),
        *(message.channel_info[name] for name in channel_fields),
    )
    raw_message = F.when(
        ~is_complete,
        parse_json_object(
            payload_text, schemas.uniform_struct(schemas.STRING, *message_fields)
        ),
    )
    raw_channel = parse_json_object(
        "spelled.channel_info", schemas.uniform_struct(schemas.STRING, *channel_fields)
    )

    def has_fields(*names: str, struct_col: str = "spelled") -> Column:
        return is_complete | all_true(
            F.col(struct_col)[name].isNotNull() for name in names
        )

    has_channel = message.channel_info.isNotNull() & has_fields(
        *channel_fields, struct_col="spelled_channel"
    )
    return (
        records.withColumn(
            "message", evaluate_once(parse_json_object(payload_text, schemas.MESSAGE))
        )
        .withColumn("spelled", raw_message)
        .withColumn("spelled_channel", raw_channel)
        .select(
            "message.*",
            read_time("message.timestamp").alias("polled_at"),
            F.col("appended_at").alias("arrived_at"),
            F.col("shard_no").alias("arrival_shard"),
            F.col("record_offset").alias("arrival_no"),
            F.struct(
                has_fields(*message_fields).alias("videos"),
                (has_fields("timestamp") & has_channel).alias("channels"),
                has_fields("video_id", "timestamp", "statistics").alias(
                    "video_history"
                ),
            ).alias("fits"),
        )
    )


def store_batch(
    tables: dict[str, Table], ledger: Table, batch: DataFrame, label: str
) -> None:
    """Write a batch of routed records to each target table, and its row counts to the ledger.

    The writes are independent: if one fails the others finish, and a retry repeats only the failed
    write. Empty batches are skipped.
    """
    spark = batch.sparkSession
    videos, channels, history = (tables[target] for target in STORE_TARGETS)

    def get_valid_records(target: str) -> DataFrame:
        return batch.filter(F.col("fits")[target])

    accepted_counts = (
        F.count_if(F.col("fits")[target]).alias(target) for target in STORE_TARGETS
    )
    with cached(batch):
        # Count first to materialize the cache. Otherwise the concurrent writes would read and
        # parse the same partition on several executors.
        counts = batch.agg(F.count("*").alias("records"), *accepted_counts).first()
        if not counts.records:
            return
        ledger_cols = [
            F.lit(count).alias(name) for name, count in counts.asDict().items()
        ]
        run_together(
            spark,
            lambda: videos.upsert(current_videos(get_valid_records("videos")), label),
            lambda: channels.upsert(
                current_channels(get_valid_records("channels")), label
            ),
            lambda: history.append(
                history_rows(get_valid_records("video_history")), label
            ),
            lambda: ledger.append(
                spark.range(1, numPartitions=1).select(*ledger_cols), label
            ),
        )


def run_store_stream(
    topics: Topics, data_dir: str, out_dir: str, every: str | None = None
) -> None:
    """Consume the raw topic into the tables in ``out_dir``, seeding missing ones from ``data_dir``."""
    spark = topics.spark
    copy_tasks = (
        partial(working_copy, spark, data_dir, out_dir, name) for name in STORE_TARGETS
    )
    tables = dict(zip(STORE_TARGETS, run_together(spark, *copy_tasks)))
    initial_counts = (
        _get_initial_row_count(table).alias(name) for name, table in tables.items()
    )
    open_table(spark, out_dir, "store_opening").create_if_absent(
        spark.range(1).select(*initial_counts)
    )

    routed = route_records(topics.subscribe([RAW_TOPIC], paced=True))
    write_batch = partial(
        store_batch, tables, open_table(spark, out_dir, "store_ledger")
    )
    checkpoint_dir = get_checkpoint_dir(out_dir, "store")
    await_streams(
        [start_stream(routed, checkpoint_dir, write_batch, every, skip_empty=False)]
    )


def build_store_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each table's initial and current row counts, and total records accepted and skipped."""
    initial_counts = open_table(spark, out_dir, "store_opening").read()
    ledger = open_table(spark, out_dir, "store_ledger").read()
    totals = ledger.agg(*(total(name).alias(name) for name in ledger.columns)).select(
        "*",
        initial_counts.select(F.struct(*STORE_TARGETS)).scalar().alias("opening"),
        *(
            _count_rows(open_table(spark, out_dir, name)).alias(f"{name}_now")
            for name in STORE_TARGETS
        ),
    )
    report_structs = (
        F.struct(
            F.lit(name).alias("target"),
            F.col("opening")[name].alias("rows_before"),
            F.col(name).alias("accepted"),
            (F.col("records") - F.col(name)).alias("skipped"),
            F.col(f"{name}_now").alias("rows_after"),
        )
        for name in STORE_TARGETS
    )
    return totals.select(F.inline(F.array(*report_structs)))


def _get_initial_row_count(table: Table) -> Column:
    """Return the table's row count, reusing the count from a fresh copy to avoid another scan."""
    copied_count = table.rows_copied()
    return _count_rows(table) if copied_count is None else F.lit(copied_count)


def _count_rows(table: Table) -> Column:
    return table.read().agg(F.count("*")).scalar()


def store_snapshot_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brokers: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the raw topic into ``videos``, ``channels`` and ``video_history``.

    The tables start as copies of those in ``data_dir``. Each accepts the records that have its
    required fields, so a record skipped by one table may still be written to the others. Returns a
    report with one row per table, covering all runs since the tables were initialized.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    run_store_stream(open_topics(spark, data_dir, brokers), data_dir, out_dir, every)
    return build_store_report(spark, out_dir)


def read_topics_excluding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    excluded: Sequence[str] = BROKER_TOPICS,
    brokers: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Dump all topics except ``excluded`` into the ``messages`` table for inspection.

    Writes one row per record. ``message`` holds the payload if it is any valid JSON value.
    """
    records = open_topics(spark, data_dir, brokers).subscribe_except(excluded)
    messages = (
        records.withColumn("decoded", is_json(utf8_text("payload")))
        .withColumn(
            "message", F.when(F.col("decoded"), F.col("payload").cast("string"))
        )
        .drop("record_key", "payload")
    )
    table = open_table(spark, resolve_output_folder(spark, out_dir), "messages")
    return stream_to_table(messages, table, every)
