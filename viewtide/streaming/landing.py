"""Land the processing topic as the ``snapshots`` dataset, which reports and streams read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.columns import IDS_PER_PARTITION
from viewtide.plans.messages import decode_snapshots
from viewtide.plans.snapshots import channel_id, channel_title
from viewtide.session import cached, resolve_output_folder
from viewtide.sources.deliveries import create_dataset, append_once
from viewtide.sources.layouts import open_table
from viewtide.sources.topics import PROCESSING_TOPIC, open_topics
from viewtide.streaming.runner import await_streams, get_checkpoint_dir, start_stream

# A landed snapshot also stores the shard and offset of its source record.
LANDED_SCHEMA = schemas.build_struct(
    schemas.SNAPSHOTS, shard_no=schemas.LONG, record_offset=schemas.LONG
)

_IDS_PER_DELIVERY = 1 << 40


def numbered(snapshots: DataFrame, delivery_no: int) -> DataFrame:
    """Add a ``snapshot_id`` that is unique across deliveries and interleaved across partitions."""
    row_index = F.monotonically_increasing_id() % IDS_PER_PARTITION
    id_offset = row_index * snapshots.rdd.getNumPartitions() + F.spark_partition_id()
    with_ids = snapshots.withColumn(
        "snapshot_id", delivery_no * _IDS_PER_DELIVERY + id_offset
    )
    return with_ids.select(*LANDED_SCHEMA.names)


def land_snapshot_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brokers: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append every decodable record of the processing topic to ``snapshots``, exactly once.

    ``received_at`` is the log append time. Duplicate, late and incomplete snapshots are kept;
    records that are not JSON objects go to ``undecodable_records`` with their payload. Returns the
    flattened dataset, with element counts in place of its arrays and maps.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    dead_letter_table = open_table(spark, out_dir, "undecodable_records")
    create_dataset(spark, out_dir, "snapshots")

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            snapshots = batch.filter("parsed").withColumnRenamed(
                "appended_at", "received_at"
            )
            append_once(
                spark, out_dir, "snapshots", partial(numbered, snapshots), label
            )
            dead_letter_table.append(batch.filter(~F.col("parsed")), label)

    records = open_topics(spark, data_dir, brokers).subscribe(
        [PROCESSING_TOPIC], paced=True
    )
    records = records.withColumn("raw", F.col("payload"))
    decoded = decode_snapshots(records, schemas.VIDEO_DETAILS.names)
    decoded = decoded.withColumn(
        "payload", F.when(~F.col("parsed"), F.col("raw"))
    ).drop("raw")
    await_streams(
        [
            start_stream(
                decoded, get_checkpoint_dir(out_dir, "snapshots"), process_batch, every
            )
        ]
    )
    return _flatten_landed(
        spark.read.schema(LANDED_SCHEMA).parquet(f"{out_dir}/snapshots.parquet")
    )


def _flatten_landed(landed: DataFrame) -> DataFrame:
    return landed.select(
        *("shard_no", "record_offset", "snapshot_id", "received_at"),
        *("video_id", "title", "description", "url"),
        channel_id(),
        channel_title(),
        "channel_info.subscriber_count",
        F.col("channel_info.video_count").alias("channel_video_count"),
        F.col("channel_info.view_count").alias("channel_view_count"),
        "published_at",
        F.array_size(F.map_keys("thumbnails")).alias("thumbnail_count"),
        "category_id",
        F.array_size("tags").alias("tag_count"),
        *("duration_seconds", "dimension", "definition", "caption", "licensed_content"),
        *("projection", "privacy_status", "license", "embeddable"),
        F.array_size("topic_categories").alias("topic_category_count"),
        "statistics.*",
        "polled_at",
    )
