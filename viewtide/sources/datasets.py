"""Read and write named datasets in a folder.

A dataset is either plain Parquet at ``<folder>/<name>.parquet`` or a table that a job maintains at
``<folder>/<name>``. Jobs read both, so the ``out_dir`` of one can be the ``data_dir`` of the next.
If a folder contains both, the table holds the newer state and takes precedence.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from viewtide import schemas
from viewtide.functions.times import utc_date
from viewtide.session import limit
from viewtide.sources import folders
from viewtide.sources.layouts import LAYOUTS, open_table
from viewtide.sources.tables import Table

SCHEMAS = {
    "snapshots": schemas.SNAPSHOTS,
    "topic_records": schemas.TOPIC_RECORDS,
    "offset_commits": schemas.OFFSET_COMMITS,
    "api_responses": schemas.API_RESPONSES,
    "search_terms": schemas.SEARCH_TERMS,
    "videos": schemas.VIDEOS,
    "channels": schemas.CHANNELS,
    "video_history": schemas.VIDEO_HISTORY,
    "video_stats": schemas.VIDEO_STATS,
    "channel_stats": schemas.CHANNEL_STATS,
    "video_windows": schemas.VIDEO_WINDOWS,
    "video_analytics": schemas.VIDEO_ANALYTICS,
    "channel_analytics": schemas.CHANNEL_ANALYTICS,
}


def find_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a dataset with its declared schema, or return None if it does not exist."""
    if name in LAYOUTS and (table := open_table(spark, folder, name)).exists():
        return table.read().select(*SCHEMAS[name].names)
    parquet_exists = folders.exists(spark, f"{folder}/{name}.parquet")
    return read_raw_dataset(spark, folder, name) if parquet_exists else None


def read_raw_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a plain Parquet dataset, ignoring any maintained table of the same name."""
    if not folders.exists(spark, path := f"{folder}/{name}.parquet"):
        raise FileNotFoundError(f"{folder} holds no {name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].names)


def read_dataset(
    spark: SparkSession, folder: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a dataset with its declared schema.

    Pass a partitioning column as ``spread_by`` before expensive per-row processing; see
    ``repartition_small_scan``.
    """
    df = find_dataset(spark, folder, name)
    if df is None:
        raise FileNotFoundError(
            f"{folder} holds neither {name}.parquet nor a table {name}"
        )
    return repartition_small_scan(df, df, spread_by) if spread_by else df


def repartition_small_scan(df: DataFrame, scan: DataFrame, by: str) -> DataFrame:
    """Repartition ``df`` across all cores if its file ``scan`` would leave most of them idle.

    JSON compresses so well that one file split can take minutes to decode. A large dataset already
    has enough splits and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, by)
        if 2 * scan.rdd.getNumPartitions() < num_cores
        else df
    )


def working_copy(spark: SparkSession, data_dir: str, out_dir: str, name: str) -> Table:
    """Open the maintained table in ``out_dir``, seeding it from ``data_dir`` if it does not exist.

    Without a source dataset the table starts empty. It is initialized once, not on every run.
    """
    table = open_table(spark, out_dir, name)
    if not table.exists():
        seed_df = find_dataset(spark, data_dir, name)
        if seed_df is not None and table.partition_by:
            seed_df = seed_df.withColumn(table.partition_by, utc_date("polled_at"))
        table.create_if_absent(seed_df)
    return table


def stream_dataset(
    spark: SparkSession, folder: str, name: str, paced: bool = False
) -> DataFrame:
    """Read a plain Parquet dataset as a file stream.

    ``paced`` limits the number of files per micro-batch; otherwise a backlog is read as one batch.
    """
    path = f"{folder}/{name}.parquet"
    # By default Spark skips files over a week older than the newest, such as restored files.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if paced:
        reader = reader.option("maxFilesPerTrigger", limit(spark, "filesPerBatch"))
    if folders.is_file(spark, path):
        # A file stream requires a directory or a glob, so use a glob that matches only this file.
        path = f"{folder}/{{{name}}}.parquet"
    return reader.parquet(path)


def source_id(spark: SparkSession, folder: str, name: str) -> str:
    """Return a short hash that identifies a plain dataset, for tracking progress per source."""
    path_identity = folders.get_path_identity(spark, f"{folder}/{name}.parquet")
    return hashlib.sha256(path_identity.encode()).hexdigest()[:16]


def write_result(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the new version of a full-refresh result and return the written rows."""
    return Table(df.sparkSession, f"{folder}/{name}", df.schema).replace(df)


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the job output stored under ``name``: a maintained table or a full-refresh result."""
    if name in LAYOUTS:
        return open_table(spark, folder, name).read()
    return spark.read.parquet(folders.find_latest_complete(spark, f"{folder}/{name}"))
