"""Metric definitions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, column

UNKNOWN = "unknown"


def engagement_ratio(statistics: ColumnOrName = "statistics") -> Column:
    """Return (likes + comments) / views: 0 without views, else null if either count is null."""
    statistics = column(statistics)
    views = statistics["view_count"]
    engagements = statistics["like_count"].cast("double") + statistics["comment_count"]
    return F.when(views > 0, engagements / views).otherwise(0.0)


def counter_delta(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return a counter's signed change, or null on 64-bit overflow so outliers cannot fail a job."""
    return F.try_subtract(after, before)


def counter_range(counter: ColumnOrName) -> Column:
    """Aggregate a counter to its max minus its min. A decrease therefore appears as growth."""
    return counter_delta(F.min(counter), F.max(counter))


def nan_to_null(metric: ColumnOrName) -> Column:
    """Replace NaN with null so that it does not propagate through sums."""
    return F.when(~F.isnan(metric), column(metric))


def mean(metric: ColumnOrName) -> Column:
    """Aggregate a metric to its unweighted mean, ignoring null and NaN values."""
    return F.avg(nan_to_null(metric))


def total(counter: ColumnOrName) -> Column:
    """Sum a counter, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(counter), F.lit(0))


def category_or_unknown(category_id: ColumnOrName = "category_id") -> Column:
    """Return the category ID, or ``UNKNOWN`` if it is null or empty."""
    category_id = column(category_id)
    return F.when(category_id != "", category_id).otherwise(UNKNOWN)


def document_id(entity_id: ColumnOrName, window_start_text: ColumnOrName) -> Column:
    """Build the index key for a video's or channel's hourly window: ``<id>_<window start>``."""
    return F.concat(entity_id, F.lit("_"), window_start_text)
