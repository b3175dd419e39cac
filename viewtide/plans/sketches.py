"""Feed-wide metrics from compact summaries: distinct counts, quantiles and frequent tags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import all_present
from viewtide.functions.metrics import category_or_unknown, engagement_ratio, total
from viewtide.functions.text import clean_tags
from viewtide.functions.times import truncate_timestamp, period_start, utc_date
from viewtide.operators.joins import lookup_join
from viewtide.session import resolve_output_folder, checkpoint_rows
from viewtide.sources.datasets import read_dataset, source_id, stream_dataset
from viewtide.sources.layouts import open_table
from viewtide.streaming.runner import await_streams, get_checkpoint_dir, start_stream

# 2^14 HyperLogLog buckets: 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def hourly_sketches(snapshots: DataFrame) -> DataFrame:
    """Count snapshots and build HyperLogLog sketches of video and channel ids per polling hour."""
    timestamped = snapshots.filter(all_present("polled_at"))
    return timestamped.groupBy(period_start("polled_at").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("video_id", SKETCH_BITS).alias("videos"),
        F.hll_sketch_agg("channel_info.id", SKETCH_BITS).alias("channels"),
    )


def estimate_tracked(sketches: DataFrame, grain: str) -> DataFrame:
    """Estimate distinct videos and channels per ``hour``, ``day``, ``week`` or ``all`` time."""

    def estimate_distinct(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(col_name)).alias(
            f"approx_{col_name}"
        )

    aggs = (
        total("readings").alias("data_points"),
        estimate_distinct("videos"),
        estimate_distinct("channels"),
    )
    if grain == "all":
        periods = sketches.agg(
            F.lit(None).cast("timestamp").alias("period_start"), *aggs
        )
    else:
        period = truncate_timestamp("hour", grain).alias("period_start")
        periods = sketches.groupBy(period).agg(*aggs)
    return periods.select(F.lit(grain).alias("grain"), "*")


def engagement_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the engagement ratio per category."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    ratios = snapshots.select(
        category_or_unknown().alias("category_id"), engagement_ratio().alias("ratio")
    )
    quantiles = F.percentile_approx(
        "ratio", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        ratios.filter(all_present("ratio"))
        .groupBy("category_id")
        .agg(
            F.count("*").alias("data_points"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def find_frequent_tags(snapshots: DataFrame, min_share: float) -> DataFrame:
    """Return the tags that appear on at least ``min_share`` of a day's snapshots.

    A video's tags repeat across polls, so identical tag lists are pre-aggregated before exploding.
    That makes exact counts cheap enough, so ``approx_count`` is exact despite its name.
    """
    dated = snapshots.filter(all_present("polled_at")).withColumn(
        "poll_date", utc_date("polled_at")
    )
    daily_totals = checkpoint_rows(
        dated.groupBy("poll_date").agg(F.count("*").alias("day_snapshots"))
    )
    tag_counts = (
        dated.groupBy("poll_date", "tags")
        .count()
        .withColumn("tag", F.explode(clean_tags("tags")))
        .groupBy("poll_date", "tag")
        .agg(F.sum("count").alias("approx_count"))
    )
    return (
        lookup_join(tag_counts, daily_totals, "poll_date", spread_by="tag")
        .filter(F.col("approx_count") / F.col("day_snapshots") >= min_share)
        .select("poll_date", "tag", "day_snapshots", "approx_count")
    )


def approx_tracked_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct videos and channels per hour and day to monitor coverage.

    Each run appends sketches of unprocessed files to ``hourly_sketches``, so late snapshots count
    toward their hour and retries are idempotent. All estimates, including the all-time total, come
    from that table alone, so they also cover hours whose snapshots have been deleted.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = open_table(spark, out_dir, "hourly_sketches")

    def append_batch(batch: DataFrame, label: str) -> None:
        table.append(hourly_sketches(batch), label)

    stream = stream_dataset(spark, data_dir, "snapshots", paced=True)
    stream = stream.select(
        "polled_at", "video_id", F.struct("channel_info.id").alias("channel_info")
    )
    stream_name = f"hourly_sketches/{source_id(spark, data_dir, 'snapshots')}"
    await_streams(
        [start_stream(stream, get_checkpoint_dir(out_dir, stream_name), append_batch)]
    )
    sketches = table.read()
    hourly, daily, overall = (
        estimate_tracked(sketches, grain) for grain in ("hour", "day", "all")
    )
    return hourly.union(daily).union(overall)


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement benchmarks per category: the median, 90th and 99th percentiles.

    They are estimated in one pass, without sorting the snapshots.
    """
    return engagement_quantiles(read_dataset(spark, data_dir, "snapshots"))


def frequent_tags(
    spark: SparkSession, data_dir: str, min_share: float = 0.02
) -> DataFrame:
    """List each day's frequent tags: those on at least ``min_share`` of that day's snapshots."""
    return find_frequent_tags(read_dataset(spark, data_dir, "snapshots"), min_share)
