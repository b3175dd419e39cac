"""Time range filters for timestamps stored as strings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import evaluate_once
from viewtide.functions.times import Instant, as_instant, read_time


def filter_last_hours(
    df: DataFrame, time_col: str, now: Instant, hours: int
) -> DataFrame:
    """Keep rows whose ``time_col`` falls in the ``hours`` up to ``now``, inclusive of both bounds.

    The column is returned as a timestamp. Valid timestamp strings sort chronologically to the
    second, so a string range filter is applied first. Predicate pushdown then skips whole Parquet
    row groups, leaving few rows to parse.
    """
    end = as_instant(now)
    start = end - timedelta(hours=hours)
    exclusive_end = end + timedelta(seconds=1)
    return (
        df.filter(
            (F.col(time_col) >= _format_iso_seconds(start))
            & (F.col(time_col) < _format_iso_seconds(exclusive_end))
        )
        .withColumn(time_col, evaluate_once(read_time(time_col)))
        .filter(F.col(time_col).between(start, end))
    )


def _format_iso_seconds(instant: datetime) -> str:
    return instant.replace(tzinfo=None).isoformat(timespec="seconds")
