"""Build the channel dashboard panels from recently written hourly channel stats.

Panels are keyed by channel *title*: channels with the same title are merged, and a renamed channel
appears twice.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.defaults import DASHBOARD_CHANNEL, DASHBOARD_NOW
from viewtide.functions.columns import all_present
from viewtide.functions.metrics import mean, total, nan_to_null
from viewtide.functions.times import Instant, as_instant, hours_between
from viewtide.operators.joins import lookup_join
from viewtide.operators.periods import filter_last_hours
from viewtide.operators.ranking import top_per_group, top_rows
from viewtide.operators.sequences import number_rows
from viewtide.session import (
    resolve_output_folder,
    checkpoint_rows,
    run_together,
    get_shuffle_partitions,
)
from viewtide.sources.datasets import read_dataset, write_result

MAX_HOURS = 72

WRITE_ORDER = ("written_at", "doc_no")
POLL_ORDER = ("polled_at", "doc_no")


def recent_channel_stats(
    spark: SparkSession, data_dir: str, now: Instant, hours: int
) -> DataFrame:
    """Read the hourly channel stats written in the ``hours`` up to ``now``."""
    return filter_last_hours(
        read_dataset(spark, data_dir, "channel_stats"), "written_at", now, hours
    )


def recent_video_stats(
    spark: SparkSession, data_dir: str, now: Instant, hours: int
) -> DataFrame:
    """Read the video readings polled in the ``hours`` up to ``now``."""
    return filter_last_hours(
        read_dataset(spark, data_dir, "video_stats"), "polled_at", now, hours
    )


def overview(stats: DataFrame) -> DataFrame:
    """Return the summary metrics as a single row, or no rows if ``stats`` is empty."""
    metrics = stats.agg(
        F.count("*").alias("documents"),
        F.count_distinct("channel_id").alias("total_channels"),
        total("video_count").alias("total_videos"),
        mean("avg_engagement").alias("avg_engagement"),
        mean("avg_likes").try_cast("bigint").alias("avg_likes"),
    )
    return metrics.filter(F.col("documents") > 0).drop("documents")


def compute_overviews(stats: DataFrame, now: Instant, max_hours: int) -> DataFrame:
    """Compute summary metrics for every range from 1 to ``max_hours``, without a scan per range.

    A row or channel counts toward the shortest range that contains it and all longer ones. The data
    is therefore pre-aggregated by shortest range, and only those few partial aggregates are
    exploded across the longer ranges.
    """
    age_hours = F.ceil(hours_between("written_at", F.lit(as_instant(now))))
    binned_stats = stats.withColumn(
        "shortest", F.greatest(age_hours, F.lit(1)).cast("int")
    )
    avg_cols = ("avg_engagement", "avg_likes")
    partial_sums = binned_stats.groupBy("shortest").agg(
        F.sum("video_count").alias("videos"),
        *(F.sum(nan_to_null(name)).alias(f"{name}_sum") for name in avg_cols),
        *(F.count(nan_to_null(name)).alias(f"{name}_count") for name in avg_cols),
    )
    channel_counts = (
        binned_stats.filter(all_present("channel_id"))
        .groupBy("channel_id")
        .agg(F.min("shortest").alias("shortest"))
        .groupBy("shortest")
        .agg(F.count("*").alias("channels"))
    )

    def compute_mean(name: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))

    return (
        partial_sums.unionByName(channel_counts, allowMissingColumns=True)
        .withColumn("range_hours", F.explode(F.sequence("shortest", F.lit(max_hours))))
        .groupBy("range_hours")
        .agg(
            total("channels").alias("total_channels"),
            total("videos").alias("total_videos"),
            compute_mean("avg_engagement").alias("avg_engagement"),
            compute_mean("avg_likes").try_cast("bigint").alias("avg_likes"),
        )
    )


def rank_titles(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top channel titles by unweighted mean engagement."""
    title_stats = (
        _filter_titled(stats)
        .groupBy("channel_title")
        .agg(
            *(
                mean(name).alias(name)
                for name in ("avg_engagement", "avg_likes", "avg_views")
            ),
            total("video_count").alias("video_count"),
        )
    )
    ranked = top_rows(
        title_stats, [F.desc_nulls_last("avg_engagement"), "channel_title"], limit
    )
    return ranked.select("channel_title", "rank_no", *title_stats.columns[1:])


def title_series(stats: DataFrame) -> DataFrame:
    """Return each title's engagement time series, with points numbered chronologically."""
    points = _filter_titled(stats).select(
        "channel_title", *WRITE_ORDER, "avg_engagement"
    )
    return number_rows(points, ["channel_title"], WRITE_ORDER).select(
        "channel_title",
        F.col("position").alias("point_no"),
        "written_at",
        "avg_engagement",
    )


def get_earliest_per_title(stats: DataFrame) -> DataFrame:
    """Return each title's earliest row, which determines its sort position and channel id."""
    rows = _filter_titled(stats).select("channel_title", "channel_id", *WRITE_ORDER)
    return top_per_group(rows, ["channel_title"], WRITE_ORDER, 1).drop("rank_no")


def title_options(stats: DataFrame) -> DataFrame:
    """Return the selectable titles, numbered in the order they were first seen."""
    return number_rows(
        get_earliest_per_title(stats).drop("channel_id"), [], WRITE_ORDER
    ).select(
        "channel_title",
        F.col("position").alias("option_no"),
        F.col("written_at").alias("first_seen"),
    )


def channel_readings(readings: DataFrame, channel_id: str | None) -> DataFrame:
    """Return one channel's readings, numbered chronologically."""
    output_cols = ("polled_at", "video_id", "title", "view_count", "like_count")
    filtered = readings.filter(F.col("channel_id") == F.lit(channel_id)).select(
        "doc_no", *output_cols
    )
    numbered = number_rows(filtered, [], POLL_ORDER)
    return numbered.select("doc_no", F.col("position").alias("row_no"), *output_cols)


def get_readings_by_title(stats: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each title to its channel's readings, numbered chronologically."""
    output_cols = ("title", "view_count", "like_count", "polled_at")
    points = readings.filter(all_present("channel_id")).select(
        "channel_id", "doc_no", *output_cols
    )
    # Any number of titles can map to one channel, so repartition its readings before the join
    # fans them out per title.
    num_partitions = get_shuffle_partitions(readings.sparkSession)
    numbered = number_rows(points, ["channel_id"], POLL_ORDER).repartition(
        num_partitions, "doc_no"
    )
    title_lookup = checkpoint_rows(
        get_earliest_per_title(stats).select("channel_title", "channel_id")
    )
    return lookup_join(numbered, title_lookup, "channel_id", spread_by="doc_no").select(
        "channel_title",
        "channel_id",
        "doc_no",
        F.col("position").alias("point_no"),
        *output_cols,
    )


def select_channel(
    stats: DataFrame, title: str | None
) -> tuple[str | None, str | None]:
    """Return the title (default: first seen) and its channel id, or ``(None, None)`` if absent."""
    rows = (
        _filter_titled(stats)
        if title is None
        else stats.filter(F.col("channel_title") == title)
    )
    first_row = rows.orderBy(*WRITE_ORDER).select("channel_title", "channel_id").first()
    return tuple(first_row) if first_row else (None, None)


def _filter_titled(stats: DataFrame) -> DataFrame:
    return stats.filter(all_present("channel_title"))


def refresh_channel_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: Instant = DASHBOARD_NOW,
    hours: int = 24,
    title: str | None = None,
) -> DataFrame:
    """Write the five dashboard panels under ``dashboard/``, and return the overview.

    The detail panel shows the channel for ``title``, which defaults to the first title seen. If the
    time range has no rows, all panels are overwritten with empty results.
    """
    if not 1 <= hours <= MAX_HOURS:
        raise ValueError(f"the dashboard shows 1 to {MAX_HOURS} hours, not {hours}")
    dashboard_dir = f"{resolve_output_folder(spark, out_dir)}/dashboard"
    stats = recent_channel_stats(spark, data_dir, now, hours)
    readings = recent_video_stats(spark, data_dir, now, hours)
    selected_title, selected_id = select_channel(stats, title)

    panel_builders = {
        "channel_readings": partial(channel_readings, readings, selected_id),
        "engagement_series": partial(title_series, stats),
        "top_channels": partial(rank_titles, stats),
        "channel_options": partial(title_options, stats),
    }

    def refresh_panel(name: str) -> DataFrame:
        return write_result(panel_builders[name](), dashboard_dir, name)

    details, *_ = run_together(
        spark, *(partial(refresh_panel, name) for name in panel_builders)
    )
    selection_cols = {
        "selected_title": F.lit(selected_title).cast("string"),
        "selected_channel_id": F.lit(selected_id).cast("string"),
        "detail_rows": details.agg(F.count("*")).scalar(),
    }
    return write_result(
        overview(stats).withColumns(selection_cols), dashboard_dir, "overview"
    )


def channel_stats_range(
    spark: SparkSession, data_dir: str, now: Instant = DASHBOARD_NOW, hours: int = 24
) -> DataFrame:
    """Return the dashboard's source rows: channel stats written in the ``hours`` up to ``now``.

    ``row_no`` orders them by write time, then ``doc_no``. Rows with an unparseable write time are
    excluded.
    """
    output_cols = (
        *("written_at", "channel_id", "channel_title"),
        *(
            "avg_engagement",
            "avg_likes",
            "avg_views",
            "video_count",
            "window_start",
            "window_end",
        ),
    )
    stats = recent_channel_stats(spark, data_dir, now, hours).select(
        "doc_no", *output_cols
    )
    numbered = number_rows(stats, [], WRITE_ORDER)
    return numbered.select("doc_no", F.col("position").alias("row_no"), *output_cols)


def video_stats_range(
    spark: SparkSession,
    data_dir: str,
    channel_id: str = DASHBOARD_CHANNEL,
    now: Instant = DASHBOARD_NOW,
    hours: int = 24,
) -> DataFrame:
    """Return one channel's readings in the time range, for its detail page.

    ``row_no`` orders them by poll time, then ``doc_no``.
    """
    return channel_readings(recent_video_stats(spark, data_dir, now, hours), channel_id)


def overview_by_hours(
    spark: SparkSession,
    data_dir: str,
    now: Instant = DASHBOARD_NOW,
    max_hours: int = MAX_HOURS,
) -> DataFrame:
    """Precompute the overview for all range lengths, so moving the slider needs no recomputation.

    Returns one row per range length that has data. The distinct channel count is exact.
    """
    return compute_overviews(
        recent_channel_stats(spark, data_dir, now, max_hours), now, max_hours
    )


def top_channels(
    spark: SparkSession,
    data_dir: str,
    now: Instant = DASHBOARD_NOW,
    hours: int = 24,
    limit: int = 10,
) -> DataFrame:
    """Build the leaderboard of channel titles by mean engagement over the time range.

    All hourly rows are weighted equally. Ties are broken by title in ascending order.
    """
    return rank_titles(recent_channel_stats(spark, data_dir, now, hours), limit)


def engagement_series(
    spark: SparkSession, data_dir: str, now: Instant = DASHBOARD_NOW, hours: int = 24
) -> DataFrame:
    """Return engagement by write time: one series per channel title, one point per hourly row.

    Values are not aggregated, and a null value represents a gap in the series.
    """
    return title_series(recent_channel_stats(spark, data_dir, now, hours))


def channel_options(
    spark: SparkSession, data_dir: str, now: Instant = DASHBOARD_NOW, hours: int = 24
) -> DataFrame:
    """Return the distinct titles in the time range for the channel picker, earliest first."""
    return title_options(recent_channel_stats(spark, data_dir, now, hours))


def channel_drilldown(
    spark: SparkSession, data_dir: str, now: Instant = DASHBOARD_NOW, hours: int = 24
) -> DataFrame:
    """Build the detail page data for all titles in the channel picker in one run.

    Each title maps to the channel in its earliest row and is joined to that channel's readings in
    the time range. A renamed channel's readings appear under both titles.
    """
    return get_readings_by_title(
        recent_channel_stats(spark, data_dir, now, hours),
        recent_video_stats(spark, data_dir, now, hours),
    )
