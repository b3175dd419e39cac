"""Maintain the history of video readings and derive deltas from its cumulative counters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import defaults, schemas
from viewtide.functions.columns import all_present
from viewtide.functions.metrics import counter_delta
from viewtide.functions.times import (
    Instant,
    add_hours,
    as_instant,
    hours_between,
    period_start,
    utc_date,
    whole_hours_between,
)
from viewtide.operators.ranking import latest_per_group
from viewtide.operators.sequences import with_previous
from viewtide.plans.snapshots import COUNTERS, filter_identified
from viewtide.session import resolve_output_folder, run_together
from viewtide.sources.datasets import read_dataset, working_copy, write_result
from viewtide.sources.layouts import open_table

# Maps short names to source columns for the counters tracked over time.
TRACKED_COUNTERS = {
    "views": "view_count",
    "likes": "like_count",
    "comments": "comment_count",
}


def history_rows(snapshots: DataFrame) -> DataFrame:
    """Project snapshots to the columns of the ``video_history`` table."""
    return snapshots.select(
        *schemas.VIDEO_HISTORY.names, utc_date("polled_at").alias("poll_date")
    )


def load_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored history with the snapshots not yet appended to it."""
    history = read_dataset(spark, data_dir, "video_history")
    return history.unionByName(
        read_dataset(spark, data_dir, "snapshots").select(history.columns)
    )


def deduplicate_readings(history: DataFrame) -> DataFrame:
    """Keep the highest reading per video and timestamp, with the row count in ``copies``."""
    return (
        filter_identified(history)
        .groupBy("video_id", "polled_at")
        .agg(
            F.max(F.struct("statistics.*")).alias("statistics"),
            F.count("*").alias("copies"),
        )
    )


def counters_as_of(readings: DataFrame, at: Instant) -> DataFrame:
    """Return each video's latest reading with a non-null view count at or before ``at``."""
    eligible_readings = readings.select("video_id", "polled_at", *COUNTERS).filter(
        all_present("video_id", "view_count") & (F.col("polled_at") <= as_instant(at))
    )
    return latest_per_group(
        eligible_readings, ["video_id"], ["polled_at", *TRACKED_COUNTERS.values()]
    )


def reading_deltas(history: DataFrame) -> DataFrame:
    """Return each reading's counters, by short name, and their deltas from the previous reading."""
    readings = (
        filter_identified(history)
        .groupBy("video_id", "polled_at")
        .agg(
            *(
                F.max(f"statistics.{counter}").alias(name)
                for name, counter in TRACKED_COUNTERS.items()
            )
        )
    )
    lagged = with_previous(
        readings, ["video_id"], ["polled_at"], ["polled_at", *TRACKED_COUNTERS]
    )
    return lagged.select(
        *readings.columns,
        F.col("previous.polled_at").alias("previous_polled_at"),
        *(
            counter_delta(f"previous.{name}", name).alias(f"{name}_delta")
            for name in TRACKED_COUNTERS
        ),
    )


def resample_hourly(history: DataFrame, carry_hours: int = 24) -> DataFrame:
    """Resample to each video's last view count per hour, forward-filling up to ``carry_hours``.

    The window runs over hourly aggregates, so partition size is bounded by the time range.
    """
    readings = filter_identified(history).select(
        "video_id", "polled_at", "statistics.view_count"
    )
    latest_views = F.max(F.struct("polled_at", "view_count"))["view_count"]
    observed_hours = (
        readings.filter(all_present("view_count"))
        .groupBy("video_id", period_start("polled_at").alias("hour"))
        .agg(latest_views.alias("closing_views"))
    )
    video_window = Window.partitionBy("video_id").orderBy("hour")
    gap_hours = F.coalesce(
        whole_hours_between("hour", F.lead("hour").over(video_window)) - 1, F.lit(0)
    )
    intervals = observed_hours.withColumns(
        {
            "gained": counter_delta(
                F.lag("closing_views").over(video_window), "closing_views"
            ),
            "gap": F.least(gap_hours, F.lit(carry_hours)),
        }
    )
    is_forward_filled = F.col("step") > 0
    return intervals.withColumn("step", F.explode(F.sequence(F.lit(0), "gap"))).select(
        "video_id",
        add_hours("hour", F.col("step")).alias("window_start"),
        "closing_views",
        F.when(is_forward_filled, 0).otherwise(F.col("gained")).alias("net_growth"),
        is_forward_filled.alias("carried"),
    )


def append_video_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, label: str = ""
) -> DataFrame:
    """Append a batch of snapshot readings to ``video_history`` and return the updated history.

    Snapshots must have a video ID, poll time and statistics; duplicates are kept. The table is
    partitioned by ``poll_date``, and existing files are never rewritten. Pass a batch ``label`` to
    make retries idempotent.
    """
    table = working_copy(
        spark, data_dir, resolve_output_folder(spark, out_dir), "video_history"
    )
    snapshots = filter_identified(read_dataset(spark, data_dir, "snapshots"))
    table.append(history_rows(snapshots.filter(all_present("statistics"))), label)
    return table.read().select("video_id", "polled_at", "poll_date", "statistics.*")


def compact_video_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered readings and write the result to ``compacted_history``.

    Keeps the reading with the highest counters per video and timestamp, comparing views first.
    ``copies`` holds the original row count. Rows missing a video ID or poll time are written to
    ``unidentified_readings``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    history = read_dataset(spark, data_dir, "video_history")
    readings = deduplicate_readings(history).withColumn(
        "poll_date", utc_date("polled_at")
    )
    unidentified = history.filter(~all_present("video_id", "polled_at"))
    table = open_table(spark, out_dir, "compacted_history")
    compacted, _ = run_together(
        spark,
        lambda: table.replace(readings.hint("rebalance", "poll_date")),
        lambda: write_result(unidentified, out_dir, "unidentified_readings"),
    )
    return compacted.select("video_id", "polled_at", "statistics.*", "copies")


def videos_as_of(
    spark: SparkSession, data_dir: str, at: Instant = defaults.REWIND_TO
) -> DataFrame:
    """Return each video's latest known counters as of the timestamp ``at``.

    Uses both history and snapshots, ordered by poll time. Ties are broken by the highest counters.
    """
    return counters_as_of(load_all_readings(spark, data_dir), at)


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counter deltas between each video's consecutive readings in the history.

    Readings with the same timestamp are merged using the maximum of each counter. ``counter_fell``
    flags downward corrections by the service, which windowed growth would count as gains. A video's
    first reading has null deltas.
    """
    delta_cols = [f"{name}_delta" for name in TRACKED_COUNTERS]
    elapsed_hours = hours_between("previous_polled_at", "polled_at")
    return reading_deltas(read_dataset(spark, data_dir, "video_history")).select(
        "video_id",
        "polled_at",
        "previous_polled_at",
        *delta_cols,
        (F.col("views_delta") / elapsed_hours).alias("views_per_hour"),
        (F.least(*delta_cols, F.lit(0)) < 0).alias("counter_fell"),
    )


def hourly_counter_grid(
    spark: SparkSession, data_dir: str, carry_hours: int = 24
) -> DataFrame:
    """Resample each video's views to an hourly time series for charting and range aggregation.

    Each hour uses its last reading. Gaps are forward-filled for up to ``carry_hours`` and flagged
    as ``carried``. A video's ``net_growth`` sums to its last ``closing_views`` minus its first.
    """
    return resample_hourly(read_dataset(spark, data_dir, "video_history"), carry_hours)
