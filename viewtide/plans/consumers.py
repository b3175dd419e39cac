"""Consumer group lag for the message log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.metrics import total
from viewtide.functions.times import micros_between
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import latest_per_group
from viewtide.session import checkpoint_rows
from viewtide.sources.datasets import read_dataset
from viewtide.sources.topics import open_topics

_SHARD_KEYS = ["topic", "shard_no"]
_MIN_OFFSET = -(2**63)


def records_between_commits(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Split each shard into ranges at its committed offsets, and aggregate the records per range.

    Each record is counted once, however many groups have yet to consume it. ``mark`` is the range's
    start offset. A shard without commits is a single range with a null ``mark``.
    """
    shard_key = F.concat_ws(":", "shard_no", "topic").alias("shard")
    start_offset = F.explode(F.array("committed_offset", F.lit(_MIN_OFFSET))).alias(
        "mark"
    )
    end_offset = F.lead("mark").over(Window.partitionBy("shard").orderBy("mark"))
    offset_ranges = checkpoint_rows(
        commits.select(shard_key, start_offset)
        .distinct()
        .withColumn("next_mark", end_offset)
    )

    offset = F.col("record_offset")
    is_out_of_range = (offset < F.col("mark")) | (offset >= F.col("next_mark"))
    record_offsets = records.select(shard_key, *_SHARD_KEYS, offset, "appended_at")
    return (
        lookup_join(
            record_offsets,
            offset_ranges,
            "shard",
            spread_by="record_offset",
            how="left",
        )
        .filter(~is_out_of_range.eqNullSafe(True))
        .groupBy(*_SHARD_KEYS, "mark")
        .agg(
            F.count("*").alias("records"),
            F.max(offset).alias("top_offset"),
            F.min("appended_at").alias("earliest"),
            F.max("appended_at").alias("latest"),
        )
    )


def measure_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest commit and lag metrics for each consumer group and shard of its topics."""
    consumer_keys = ["group_id", *_SHARD_KEYS]
    latest_commits = checkpoint_rows(
        latest_per_group(commits, consumer_keys, ["committed_at", "commit_id"]).drop(
            "commit_id"
        )
    )
    range_stats = checkpoint_rows(records_between_commits(records, latest_commits))
    group_offsets = (
        latest_commits.select("group_id", "topic")
        .distinct()
        .join(range_stats.select(*_SHARD_KEYS).distinct(), "topic")
        .join(latest_commits, consumer_keys, "full")
    )
    is_pending = F.isnull("committed_offset") | (
        F.col("mark") >= F.col("committed_offset")
    )
    oldest_pending_at = F.min(F.when(is_pending, F.col("earliest")))
    return (
        group_offsets.join(range_stats, _SHARD_KEYS, "left")
        .groupBy(*group_offsets.columns)
        .agg(
            F.max("top_offset").alias("last_offset"),
            total(F.when(is_pending, F.col("records"))).alias("lag_records"),
            oldest_pending_at.alias("oldest_pending_at"),
            F.coalesce(
                micros_between(oldest_pending_at, F.max("latest")), F.lit(0)
            ).alias("lag_us"),
        )
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, brokers: str | None = None
) -> DataFrame:
    """Report lag per consumer group, topic and shard, to identify stalled or slow consumers.

    A group is assumed to consume the topics it has committed to. Its latest commit is used, even if
    it rewound the offset; with no commit, the whole shard is pending. ``lag_records`` is a record
    count, not an offset difference, and ``lag_us`` is the time from the oldest pending record to
    the shard's latest record.
    """
    commits = read_dataset(spark, data_dir, "offset_commits")
    return measure_lag(commits, open_topics(spark, data_dir, brokers).read())
