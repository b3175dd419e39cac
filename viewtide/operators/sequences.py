"""Row numbers, lags, runs and quantiles over ordered groups of any size.

A standard window processes each group in a single task. Here, rows are range-partitioned by group
and sort order into evenly sized partitions (*slices*), so a large group spans many. Each slice is
processed independently, with one or two rows per slice and group carrying state across boundaries.

``order_by`` must be unique within a group. Null is treated as a regular group key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.columns import IDS_PER_PARTITION, ColumnOrName, column
from viewtide.operators.joins import fits_broadcast, null_safe_join
from viewtide.session import checkpoint_rows, get_shuffle_partitions

# Constant column used as a global partition key. Windows over it see only one row per slice.
_TABLE = "_table"


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    If ``keys`` is empty, the whole table is one group. The rows are sorted once.
    """
    sliced = _sort_into_partitions(df, keys, order_by)
    group_window = Window.partitionBy(_TABLE, *keys)
    slice_stats = sliced.groupBy(_TABLE, "_slice", *keys).agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offsets = slice_stats.select(
        "_slice",
        *keys,
        (F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    if keys:
        offsets = checkpoint_rows(offsets)
    # Without keys there is only one offset per slice, so it is always safe to broadcast.
    if not keys or fits_broadcast(offsets):
        offsets = F.broadcast(offsets)
    return null_safe_join(sliced, offsets, ["_slice", *keys]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("position"), "group_size"
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``value_cols``; null for a group's first.

    Rows are sorted in descending order because a slice's first row is easier to find than its last.
    That boundary row is copied to the preceding slice, where it sorts last.
    """
    sliced = _sort_into_partitions(df, keys, [F.desc(name) for name in order_by])
    first_rows = sliced.filter(F.col("_place") % IDS_PER_PARTITION == 0)
    previous_slice = F.lag("_slice").over(Window.partitionBy(_TABLE).orderBy("_slice"))
    boundary_rows = first_rows.withColumn("_slice", previous_slice)
    descending_window = Window.partitionBy(*keys, "_slice").orderBy("_place")
    return (
        sliced.withColumn("_own", F.lit(True))
        .unionByName(boundary_rows.withColumn("_own", F.lit(False)))
        .transform(_repartition_by_slice)
        .withColumn("previous", F.lead(F.struct(*value_cols)).over(descending_window))
        .filter("_own")
        .select(*df.columns, "previous")
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per run of consecutive rows with the same ``value_col`` within a group.

    Each row has the keys, the value, the run's first ``order_by`` values and its ``run_size``.
    """
    sliced = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    local_runs = checkpoint_rows(
        _repartition_by_slice(sliced)
        .withColumn("_row", F.row_number().over(slice_window))
        .withColumn("_before", F.lag(F.struct(value_col)).over(slice_window))
        .withColumn("_end", F.count("*").over(Window.partitionBy(*keys, "_slice")) + 1)
        .filter(~F.struct(value_col).eqNullSafe(F.col("_before")))
        .withColumn("_next", F.lead("_row").over(slice_window))
        .withColumn("run_size", F.coalesce("_next", "_end") - F.col("_row"))
    )
    # Only runs at a slice boundary can be part of a longer run: at most two per slice and group.
    is_slice_start = F.col("_row") == 1
    is_boundary = is_slice_start | F.isnull("_next")
    group_window = Window.partitionBy(*keys).orderBy("_slice", "_row")
    continues_run = is_slice_start & F.struct(value_col).eqNullSafe(
        F.lag(F.struct(value_col)).over(group_window)
    )
    merged_runs = (
        local_runs.filter(is_boundary)
        .withColumn("_starts", ~continues_run)
        .withColumn("_run", F.count_if("_starts").over(group_window))
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min(F.struct(*order_by)).alias("_first"),
            F.sum("run_size").alias("run_size"),
        )
        .select(*keys, value_col, "_first.*", "run_size")
    )
    return (
        local_runs.filter(~is_boundary).select(*merged_runs.columns).union(merged_runs)
    )


def nearest_rank(value_col: ColumnOrName, percentile: int) -> Column:
    """Return an aggregate selecting the value at position ``ceil(group_size * percentile / 100)``.

    The rows must already be numbered in ``value_col`` order.
    """
    rank = F.call_function("div", F.col("group_size") * percentile + 99, F.lit(100))
    return F.max(F.when(F.col("position") == rank, column(value_col)))


def _sort_into_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range bounds are sampled, so checkpoint the slices to keep them consistent across both reads.
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint_rows(sorted_df.withColumns(id_cols).withColumn(_TABLE, F.lit(0)))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    # A window's hash partitioning could put several slices of a large group in the same partition.
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), "_slice")
