"""Top-N row selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, column
from viewtide.operators.joins import bloom_filter_rows
from viewtide.operators.sequences import number_rows

# Up to this value, Spark applies the per-group limit in each map task. Larger limits would send
# too many rows to a single task, so rows are numbered with a distributed sort instead.
MAP_SIDE_LIMIT = 1_000


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank_no``."""
    if limit > MAP_SIDE_LIMIT:
        return top_per_group(df, [], order_by, limit)
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("rank_no", rank)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``rank_no``, for any group size."""
    if limit > MAP_SIDE_LIMIT:
        top_df = number_rows(df, keys, order_by).filter(F.col("position") <= limit)
        return top_df.select(
            *df.columns, F.col("position").cast("int").alias("rank_no")
        )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per group, ranking nulls lowest."""
    descending = [column(value).desc_nulls_last() for value in order_by]
    return top_per_group(df, keys, descending, 1).drop("rank_no")


def prefilter_latest_candidates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per group, plus a few false positives.

    Only the ``keys`` and ``order_by`` columns are ranked. Use this to prefilter wide tables before
    ``latest_per_group``, which sorts all of a task's rows at full width. ``df`` is read twice and
    must be deterministic.
    """
    return bloom_filter_rows(
        df, latest_per_group(df.select(*keys, *order_by), keys, order_by)
    )
