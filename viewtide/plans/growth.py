"""Video and channel growth metrics: rankings, view spikes, title changes, and views by age.

Readings are aggregated by hour or day before applying a window partitioned by video or channel, so
partition size is bounded by the time range rather than the polling frequency.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.functions.columns import all_present, all_true, evaluate_once
from viewtide.functions.metrics import category_or_unknown, counter_delta, counter_range
from viewtide.functions.times import (
    add_hours,
    period_start,
    read_time,
    utc_date,
    whole_hours_between,
)
from viewtide.operators.ranking import latest_per_group, top_per_group
from viewtide.operators.sequences import collapse_runs, nearest_rank, number_rows
from viewtide.plans.snapshots import (
    get_views_with_age,
    channel_id,
    filter_identified,
    filter_with_views,
)
from viewtide.sources.datasets import read_dataset

# Number of intervals between observed hours used as the baseline for spike detection.
BASELINE_STEPS = 3
MIN_CURVE_POINTS = 3


def hourly_views(snapshots: DataFrame) -> DataFrame:
    """Return the maximum view count and view growth per video and observed hour."""
    hour = period_start("polled_at").alias("window_start")
    return (
        filter_with_views(snapshots)
        .groupBy(hour, "video_id")
        .agg(
            counter_range("views").alias("views_growth"),
            F.max("views").alias("total_views"),
        )
    )


def hourly_charts(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return each hour's top videos by view growth, with their rank in the preceding hour."""
    growing = hourly_views(snapshots).filter(F.col("views_growth") > 0)
    rankings = top_per_group(
        growing, ["window_start"], [F.desc("views_growth"), "video_id"], limit
    )
    video_window = Window.partitionBy("video_id").orderBy("window_start")
    is_consecutive = F.lag("window_start").over(video_window) == add_hours(
        "window_start", -1
    )
    return rankings.select(
        "window_start",
        "video_id",
        "rank_no",
        F.when(is_consecutive, F.lag("rank_no").over(video_window)).alias(
            "previous_rank"
        ),
        "views_growth",
        "total_views",
    )


def find_spikes(snapshots: DataFrame, min_gain: int, factor: int) -> DataFrame:
    """Return the observed hours whose view rate exceeds ``factor`` times the trailing baseline."""
    video_window = Window.partitionBy("video_id").orderBy("window_start")

    def compute_growth(start_lag: int, end_lag: int) -> Column:
        views, hours = (
            [F.lag(name, offset).over(video_window) for offset in (start_lag, end_lag)]
            for name in ("total_views", "window_start")
        )
        return F.struct(
            counter_delta(*views).alias("gain"),
            whole_hours_between(*hours).alias("hours"),
        )

    intervals = hourly_views(snapshots).withColumns(
        {"last": compute_growth(1, 0), "base": compute_growth(1 + BASELINE_STEPS, 1)}
    )
    current, baseline = F.col("last"), F.col("base")
    # Cross-multiply as decimals so rounding cannot flag a rate exactly at the threshold.
    decimal_type = "decimal(20, 0)"
    exceeds_threshold = current.gain.cast(
        decimal_type
    ) * baseline.hours > baseline.gain.cast(decimal_type) * (current.hours * factor)
    return intervals.filter(
        (current.gain >= min_gain) & (baseline.gain >= 0) & exceeds_threshold
    ).select(
        "video_id",
        "window_start",
        current.gain.alias("views_gained"),
        (current.gain / current.hours).alias("views_per_hour"),
        (baseline.gain / baseline.hours).alias("baseline_per_hour"),
    )


def daily_channel_changes(snapshots: DataFrame) -> DataFrame:
    """Return each channel's end-of-day counters and deltas from its previous observed day."""
    counters = schemas.CHANNEL_COUNTERS.names
    readings = snapshots.select(
        channel_id(),
        utc_date("polled_at").alias("poll_date"),
        *(f"channel_info.{name}" for name in counters),
        "polled_at",
        "snapshot_id",
    )
    channel_not_found = all_true(F.col(name) == 0 for name in counters)
    valid_readings = readings.filter(
        all_present("channel_id", "polled_at", *counters) & ~channel_not_found
    )
    daily_latest = latest_per_group(
        valid_readings, ["channel_id", "poll_date"], ["polled_at", "snapshot_id"]
    )
    channel_window = Window.partitionBy("channel_id").orderBy("poll_date")
    delta_aliases = zip(
        counters, ("subscribers_change", "videos_change", "views_change")
    )
    return daily_latest.select(
        "channel_id",
        "poll_date",
        F.lag("poll_date").over(channel_window).alias("previous_date"),
        *counters,
        *(
            counter_delta(F.lag(counter).over(channel_window), counter).alias(name)
            for counter, name in delta_aliases
        ),
    )


def build_title_history(snapshots: DataFrame) -> DataFrame:
    """Collapse a video's consecutive readings with the same title into one row per version."""
    order_cols = ["polled_at", "snapshot_id"]
    readings = (
        filter_identified(snapshots)
        .filter(all_present("title"))
        .select("video_id", "title", *order_cols)
    )
    versions = number_rows(
        collapse_runs(readings, ["video_id"], order_cols, "title"),
        ["video_id"],
        order_cols,
    )
    next_versions = versions.select(
        "video_id",
        (F.col("position") - 1).alias("position"),
        F.col("polled_at").alias("valid_to"),
    )
    return versions.join(next_versions, ["video_id", "position"], "left").select(
        "video_id",
        F.col("position").alias("version_no"),
        "title",
        F.col("polled_at").alias("valid_from"),
        "valid_to",
        F.col("run_size").alias("data_points"),
    )


def view_rates_around_title_changes(snapshots: DataFrame, hours: int) -> DataFrame:
    """Compute view rates in the ``hours`` before and after a title change, per video and hour.

    Each rate spans the first to last observed hour of its period. Both include the change hour.
    """
    title_changes = (
        build_title_history(snapshots)
        .filter(F.col("version_no") > 1)
        .groupBy("video_id", period_start("valid_from").alias("changed_in"))
        .agg(F.max_by("title", "version_no").alias("new_title"))
    )
    surrounding_hours = (
        title_changes.withColumn(
            "step", F.explode(F.sequence(F.lit(-hours), F.lit(hours)))
        )
        .withColumn("window_start", add_hours("changed_in", F.col("step")))
        .join(hourly_views(snapshots), ["video_id", "window_start"], "left")
    )

    def compute_view_rate(in_period: Column) -> Column:
        point = F.when(
            in_period & all_present("total_views"), F.struct("step", "total_views")
        )
        first, last = F.min(point), F.max(point)
        return F.try_divide(
            last.total_views - first.total_views, last.step - first.step
        )

    return surrounding_hours.groupBy(*title_changes.columns).agg(
        compute_view_rate(F.col("step") <= 0).alias("views_per_hour_before"),
        compute_view_rate(F.col("step") >= 0).alias("views_per_hour_after"),
    )


def age_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute exact view count quantiles by category and video age in whole hours."""
    group_cols = ["category_id", "age_hours"]
    videos = (
        filter_with_views(snapshots)
        .select("video_id", "category_id", "published_at", "polled_at", "views")
        .withColumn("published", evaluate_once(read_time("published_at")))
        .filter(F.col("published") <= F.col("polled_at"))
        .groupBy(
            category_or_unknown().alias("category_id"),
            whole_hours_between("published", "polled_at").alias("age_hours"),
            "video_id",
        )
        .agg(F.max("views").alias("views"))
    )
    return (
        number_rows(videos, group_cols, ["views", "video_id"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("video_count"),
            nearest_rank("views", 50).alias("median_views"),
            nearest_rank("views", 90).alias("p90_views"),
        )
    )


def fit_power_laws(snapshots: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(views) on ln(age) per video in a single aggregation.

    Requires at least ``MIN_CURVE_POINTS`` points spanning an hour or more, and non-constant views.
    """
    points = (
        get_views_with_age(snapshots)
        .filter(F.col("age") > 0)
        .groupBy("video_id", "polled_at")
        .agg(F.log(F.max("age")).alias("x"), F.max("views").alias("views"))
    )
    log_views = F.log("views")
    slope = F.regr_slope(log_views, "x")
    can_fit = (
        (F.count("*") >= MIN_CURVE_POINTS)
        & (counter_range("views") > 0)
        & (F.max("polled_at") >= add_hours(F.min("polled_at"), 1))
    )
    curves = points.groupBy("video_id").agg(
        F.count("*").alias("data_points"),
        slope.alias("growth_exponent"),
        F.exp(F.avg(log_views) + slope * (F.max("x") - F.avg("x"))).alias(
            "fitted_views"
        ),
        can_fit.alias("is_fit"),
    )
    return curves.filter("is_fit").drop("is_fit")


def trending_videos(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank the top ``limit`` videos by views gained within each hour.

    ``previous_rank`` is null if the video was not ranked one hour earlier.
    """
    return hourly_charts(read_dataset(spark, data_dir, "snapshots"), limit)


def view_spikes(
    spark: SparkSession, data_dir: str, min_gain: int = 100, factor: int = 3
) -> DataFrame:
    """Detect hours in which a video's view rate spikes above its trailing baseline.

    The baseline is the rate over the previous three intervals between observed hours. A spike
    exceeds ``factor`` times the baseline and gains at least ``min_gain`` views.
    """
    return find_spikes(read_dataset(spark, data_dir, "snapshots"), min_gain, factor)


def channel_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily subscriber, video and view counts with their deltas.

    Uses the last poll of each day, ignoring polls where the channel was not found. Deltas are
    relative to ``previous_date``, the previous day with a valid poll.
    """
    return daily_channel_changes(read_dataset(spark, data_dir, "snapshots"))


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each video's title from snapshots in poll order.

    A version is valid until the next one starts; the current version has a null ``valid_to``.
    Reverting to an earlier title creates a new version.
    """
    return build_title_history(read_dataset(spark, data_dir, "snapshots"))


def retitle_effects(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Compare a video's view rate in the ``hours`` before and after each title change.

    Changes in the same hour count as one. A rate is null with fewer than two observed hours.
    """
    return view_rates_around_title_changes(
        read_dataset(spark, data_dir, "snapshots"), hours
    )


def views_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th percentile views by category and video age.

    Each video counts once per whole hour of age, using its maximum view count in that hour.
    """
    return age_quantiles(read_dataset(spark, data_dir, "snapshots"))


def growth_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's growth exponent in the power law views ~ age ^ exponent.

    An exponent near 1 indicates linear growth; near 0, views have plateaued. ``fitted_views`` is
    the fitted value at the last poll.
    """
    return fit_power_laws(read_dataset(spark, data_dir, "snapshots"))
