"""Spark session setup, shared storage, and checkpointing and caching helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

# Tuning only: no result depends on these, so the jobs also run in a session built elsewhere.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default library limits. Override them per session with ``spark.viewtide.<name>``.
LIMITS = {
    # Maximum size of a lookup table to broadcast.
    "broadcastBytes": 32 * 1024 * 1024,
    # Maximum rows per join key in one task before the key is salted.
    "rowsPerSalt": 50_000,
    # Maximum backlog that a rate-limited stream processes before checkpointing its progress.
    "filesPerBatch": 10_000,
    "recordsPerBatch": 500_000_000,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("viewtide").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of the ``LIMITS``, or its default."""
    return int(spark.conf.get(f"spark.viewtide.{name}", str(LIMITS[name])))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot coalesce.

    Uses the session's setting. If it is unset in local mode, uses the default parallelism instead,
    because Spark's default of 200 partitions is too many for a single machine.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_SETTING))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared storage folder, which all executors can access and which outlives them.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="viewtide-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique folder path on shared storage."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_folder(spark)}/viewtide-{uuid.uuid4().hex}"
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    # ``toDF`` assigns new expression IDs, so joining the result to its source is not ambiguous.
    return rows.checkpoint().toDF(*rows.columns)


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so Spark has accurate size statistics.

    Use this instead of ``checkpoint_rows`` for iterative state. A checkpoint inherits its plan's
    size estimate, and a join multiplies the estimates of its inputs. If each iteration joins a
    DataFrame to one derived from it, the estimate soon has millions of digits and planning hangs.
    """
    rows.write.parquet(folder := resolve_output_folder(rows.sparkSession, None))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    A failed action does not cancel the others; its exception is raised once all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
