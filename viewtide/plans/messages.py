"""Snapshot JSON serialization and deserialization, and checks on the snapshot topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from viewtide import schemas
from viewtide.functions.columns import all_present, evaluate_once
from viewtide.functions.metrics import total
from viewtide.functions.payloads import parse_json_object, utf8_text
from viewtide.functions.times import read_time
from viewtide.session import resolve_output_folder
from viewtide.sources.datasets import read_dataset
from viewtide.sources.topics import (
    PROCESSING_TOPIC,
    RAW_TOPIC,
    SNAPSHOT_TOPICS,
    open_topics,
)

ANALYZED_FIELDS = ("video_id", "title", "published_at", "channel_info", "statistics")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def encode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Serialize the 21 fields of each snapshot as a JSON object in ``payload``."""
    message = F.struct(
        *schemas.VIDEO_DETAILS.names, F.col("polled_at").alias("timestamp")
    )
    return snapshots.select(
        F.to_json(message, _JSON_OPTIONS).cast("binary").alias("payload")
    )


def decode_snapshots(
    records: DataFrame, fields: Sequence[str] = ANALYZED_FIELDS
) -> DataFrame:
    """Replace ``payload`` with the requested ``fields``, ``polled_at`` and a ``parsed`` flag.

    No records are dropped, in batch or streaming mode; malformed payloads yield null fields.
    """
    schema = StructType([schemas.MESSAGE[name] for name in (*fields, "timestamp")])
    message = evaluate_once(parse_json_object(utf8_text("payload"), schema))
    return records.withColumn("message", message).select(
        *records.drop("payload").columns,
        F.col("message").isNotNull().alias("parsed"),
        *(f"message.{name}" for name in fields),
        evaluate_once(read_time("message.timestamp")).alias("polled_at"),
    )


def compare_topics(records: DataFrame) -> DataFrame:
    """Find snapshots (by video id and timestamp string) missing or duplicated in either topic."""
    # Variants preserve each field's JSON type, distinguishing the string "7" from the number 7.
    key_schema = schemas.uniform_struct(VariantType(), "video_id", "timestamp")
    decoded = records.select(
        "topic",
        evaluate_once(parse_json_object(utf8_text("payload"), key_schema)).alias(
            "message"
        ),
    )
    video_id, timestamp = (
        F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
        for field in (F.col("message")[name] for name in key_schema.names)
    )
    raw = F.col("raw_copies")
    processing = F.col("processing_copies")
    finding = F.when(raw == 0, "missing_in_raw").when(
        processing == 0, "missing_in_processing"
    )
    return (
        decoded.select(
            "topic", video_id.alias("video_id"), timestamp.alias("timestamp_text")
        )
        .filter(all_present("video_id", "timestamp_text"))
        .groupBy("video_id", "timestamp_text")
        .agg(
            F.count_if(F.col("topic") == RAW_TOPIC).alias("raw_copies"),
            F.count_if(F.col("topic") == PROCESSING_TOPIC).alias("processing_copies"),
        )
        .filter((raw != 1) | (processing != 1))
        .withColumn("finding", finding.otherwise("repeated"))
    )


def describe_shards(records: DataFrame) -> DataFrame:
    """Summarize record counts, sizes, offsets, offset gaps and append times per topic and shard."""
    min_offset = F.min("record_offset")
    max_offset = F.max("record_offset")
    return records.groupBy("topic", "shard_no").agg(
        F.count("*").alias("records"),
        total(F.octet_length("payload")).alias("payload_bytes"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset + 1 - F.count("*")).alias("missing_offsets"),
        F.min("appended_at").alias("first_appended_at"),
        F.max("appended_at").alias("last_appended_at"),
    )


def parse_snapshots(
    spark: SparkSession, data_dir: str, brokers: str | None = None
) -> DataFrame:
    """Parse each record of the processing topic into a row of typed columns.

    Unless the payload is a single UTF-8 JSON object, ``parsed`` is false and the decoded columns
    are null. Within a valid object, an invalid counter or timestamp nulls only that column.
    """
    records = open_topics(spark, data_dir, brokers).read([PROCESSING_TOPIC])
    return decode_snapshots(records).select(
        "shard_no",
        "record_offset",
        "parsed",
        "video_id",
        "title",
        "published_at",
        F.col("channel_info.id").alias("channel_id"),
        F.col("channel_info.title").alias("channel_title"),
        "channel_info.subscriber_count",
        F.col("channel_info.video_count").alias("channel_video_count"),
        F.col("channel_info.view_count").alias("channel_view_count"),
        "statistics.*",
        "polled_at",
    )


def publish_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Replay stored snapshots to both topics, for example to rebuild a consumer.

    Returns selected fields of every message in the topics after publishing, decoded from the log,
    to verify that the messages arrived intact.
    """
    topics = open_topics(spark, resolve_output_folder(spark, out_dir), brokers)
    snapshots = read_dataset(spark, data_dir, "snapshots", spread_by="snapshot_id")
    topics.publish(encode_snapshots(snapshots), SNAPSHOT_TOPICS)

    member_count = F.array_size(F.json_object_keys(F.col("payload").cast("string")))
    published = topics.read(SNAPSHOT_TOPICS).withColumn("member_count", member_count)
    return decode_snapshots(published, (*ANALYZED_FIELDS, "tags", "thumbnails")).select(
        "topic",
        "member_count",
        "video_id",
        "title",
        F.col("channel_info.id").alias("channel_id"),
        "statistics.view_count",
        F.array_size("tags").alias("tag_count"),
        F.array_size(F.map_keys("thumbnails")).alias("thumbnail_count"),
        "polled_at",
    )


def reconcile_topics(
    spark: SparkSession, data_dir: str, brokers: str | None = None
) -> DataFrame:
    """Audit the dual write by finding snapshots that do not appear exactly once in each topic.

    Returns one row per such snapshot, with its count in each topic. A record too malformed to
    identify counts as missing.
    """
    return compare_topics(open_topics(spark, data_dir, brokers).read(SNAPSHOT_TOPICS))


def topic_inventory(
    spark: SparkSession, data_dir: str, brokers: str | None = None
) -> DataFrame:
    """Summarize the log with one row per topic and shard.

    Useful for detecting idle topics, skewed shards and offset gaps within a shard.
    """
    return describe_shards(open_topics(spark, data_dir, brokers).read())
