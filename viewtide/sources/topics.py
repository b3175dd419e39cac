"""The message log, backed by Kafka or by a folder of Parquet files.

Both backends return records as ``schemas.TOPIC_RECORDS`` and provide at-least-once delivery. Each
consumer has its own checkpoint folder, so consumers never affect each other.
"""

import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import IDS_PER_PARTITION
from viewtide.session import limit
from viewtide.sources import folders
from viewtide.sources.datasets import (
    read_dataset,
    repartition_small_scan,
    stream_dataset,
)
from viewtide.sources.deliveries import append_once

RAW_TOPIC = "raw_stats"
PROCESSING_TOPIC = "stats_for_processing"
SNAPSHOT_TOPICS = (RAW_TOPIC, PROCESSING_TOPIC)

# Internal topics of the broker and its connectors.
BROKER_TOPICS = (
    "__consumer_offsets",
    "local-connect-config",
    "local-connect-offsets",
    "local-connect-status",
)

_SHARDS_PER_DELIVERY = 1 << 32
# Repeated message content lies further apart than the window of Snappy, Spark's default codec.
_COMPRESSION = "zstd"
# Each open file buffers a compressed row group. This budget is shared by all of a task's files.
_BUFFER_BYTES = 16 * 1024 * 1024

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_PUBLISH_LOCK = threading.Lock()


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored in a folder's ``topic_records`` dataset, partitioned by topic."""

    spark: SparkSession
    folder: str

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read the current records of ``topics``, or of all topics if none are given."""
        records = self._scan(topics)
        return repartition_small_scan(records, records, by="record_offset")

    def subscribe(
        self,
        topics: Sequence[str] = (),
        since: datetime | None = None,
        paced: bool = False,
    ) -> DataFrame:
        """Stream ``topics`` (all by default) from the earliest offset or from ``since``."""
        log = stream_dataset(self.spark, self.folder, "topic_records", paced)
        records = _filter_topics(
            log.filter(F.col("appended_at") >= since) if since else log, topics
        )
        return repartition_small_scan(records, self._scan(topics), by="record_offset")

    def subscribe_except(self, excluded: Sequence[str]) -> DataFrame:
        """Stream all topics except ``excluded`` from the earliest offset, with rate limiting."""
        return self.subscribe(paced=True).filter(~F.col("topic").isin(*excluded))

    def publish(
        self, messages: DataFrame, topics: Sequence[str], label: str = ""
    ) -> None:
        """Append each ``payload`` to all ``topics`` as an unkeyed record, once per ``label``.

        Each partition of ``messages`` becomes a new shard, and a record's offset is its row number
        in that shard. The messages are computed once and written to all topics in a single pass.
        """

        def build_records(delivery_no: int) -> DataFrame:
            return messages.select(
                (F.spark_partition_id() + delivery_no * _SHARDS_PER_DELIVERY).alias(
                    "shard_no"
                ),
                (F.monotonically_increasing_id() % IDS_PER_PARTITION).alias(
                    "record_offset"
                ),
                F.current_timestamp().alias("appended_at"),
                F.lit(None).cast("binary").alias("record_key"),
                "payload",
            )

        def write_records(records: DataFrame, staging_dir: str) -> None:
            exploded = records.withColumn("topic", F.explode(F.lit(list(topics))))
            writer = exploded.write.option(
                "parquet.block.size", _BUFFER_BYTES // len(topics)
            )
            with _PUBLISH_LOCK, _concurrent_file_writers(
                records.sparkSession, len(topics)
            ):
                writer.parquet(
                    staging_dir, partitionBy="topic", compression=_COMPRESSION
                )
            # A stream infers the partition layout at startup, so even an empty topic needs a file.
            for folder in (
                f"{staging_dir}/{_topic_partition_folder(topic)}" for topic in topics
            ):
                if not folders.exists(self.spark, folder):
                    records.limit(0).write.parquet(folder, compression=_COMPRESSION)

        append_once(
            self.spark,
            self.folder,
            "topic_records",
            build_records,
            label,
            write_records,
        )

    def _scan(self, topics: Sequence[str]) -> DataFrame:
        return _filter_topics(
            read_dataset(self.spark, self.folder, "topic_records"), topics
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics of a Kafka cluster. The session needs Spark's Kafka connector on its classpath."""

    spark: SparkSession
    brokers: str

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read the current records of ``topics``, or of all topics if none are given."""
        return from_kafka(self.spark.read.load(format="kafka", **self.options(topics)))

    def subscribe(
        self,
        topics: Sequence[str] = (),
        since: datetime | None = None,
        paced: bool = False,
    ) -> DataFrame:
        """Stream ``topics`` (all by default) from the earliest offset or from ``since``."""
        options = self.options(topics, since, paced)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def subscribe_except(self, excluded: Sequence[str]) -> DataFrame:
        """Stream all topics except ``excluded`` from the earliest offset, with rate limiting."""
        options = self.options(paced=True) | {
            "subscribePattern": build_exclusion_pattern(excluded)
        }
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(
        self, messages: DataFrame, topics: Sequence[str], label: str = ""
    ) -> None:
        """Send each ``payload`` to all ``topics``, unkeyed. Kafka cannot deduplicate by label."""
        topic = F.explode(F.lit(list(topics))).alias("topic")
        writer = messages.select(topic, F.col("payload").alias("value")).write
        writer.format("kafka").option("kafka.bootstrap.servers", self.brokers).save()

    def options(
        self,
        topics: Sequence[str] = (),
        since: datetime | None = None,
        paced: bool = False,
    ) -> dict[str, str]:
        """Build the connector's read options. Kafka partitions are split to use every core."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **(
                {"subscribe": ",".join(topics)}
                if topics
                else {"subscribePattern": ".*"}
            ),
        }
        if since:
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = "earliest"
        if paced:
            options["maxOffsetsPerTrigger"] = str(limit(self.spark, "recordsPerBatch"))
        return options


Topics = FolderTopics | KafkaTopics


def open_topics(spark: SparkSession, folder: str, brokers: str | None = None) -> Topics:
    """Return the Kafka backend if ``brokers`` is set, otherwise the file backend in ``folder``."""
    return KafkaTopics(spark, brokers) if brokers else FolderTopics(spark, folder)


def build_exclusion_pattern(excluded: Sequence[str]) -> str:
    """Build a regex that matches every topic name except those in ``excluded``."""
    return "".join(f"(?!{re.escape(topic)}$)" for topic in excluded) + ".*"


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("shard_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
    )


@contextmanager
def _concurrent_file_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily let each task write ``count`` partitions concurrently to avoid a sort."""
    previous_value = spark.conf.get(_OPEN_FILES_SETTING, None)
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_OPEN_FILES_SETTING, count + 1)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, previous_value)


def _topic_partition_folder(topic: str) -> str:
    """Return a topic's partition folder name, percent-encoded as Spark expects when reading."""
    return "topic=" + re.sub(
        r"(?![\w.-])[\x00-\x7F]", lambda m: f"%{ord(m[0]):02X}", topic
    )


def _filter_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return records.filter(F.col("topic").isin(*topics)) if topics else records
