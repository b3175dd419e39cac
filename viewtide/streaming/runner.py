"""Helpers to start and await streaming queries with exactly-once table writes."""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.times import Instant, as_instant
from viewtide.session import SHUFFLE_SETTING, cached, get_shuffle_partitions
from viewtide.sources import folders
from viewtide.sources.tables import Table

WriteBatch = Callable[[DataFrame, str], object]

# Use RocksDB because the state of a large backlog exceeds the heap. Session config takes precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = threading.Lock()
_START_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


def get_checkpoint_dir(out_dir: str, stream_name: str) -> str:
    """Return the checkpoint directory that holds a stream's offsets and state."""
    return f"{out_dir}/progress/{stream_name}"


def start_stream(
    df: DataFrame,
    progress_dir: str,
    write_batch: WriteBatch,
    every: str | None = None,
    stateful_mode: str | None = None,
    skip_empty: bool = True,
) -> StreamingQuery:
    """Start a query that passes each non-empty micro-batch and its label to ``write_batch``.

    The label is stable across retries. ``every`` is the trigger interval; without it, the query
    stops after processing the available data. Queries that aggregate or join pass their output mode
    as ``stateful_mode``. Checking for an empty batch starts a scan of every partition, so disable
    ``skip_empty`` if ``write_batch`` already counts its rows.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id}.{batch_id}"
        if stateful_mode:
            # State is committed as a side effect of computing the batch, so fully materialize it once.
            with cached(batch):
                if batch.count() or not skip_empty:
                    write_batch(batch, label)
        elif not (skip_empty and batch.isEmpty()):
            write_batch(batch, label)

    writer = df.writeStream.foreachBatch(process_batch).outputMode(
        stateful_mode or "append"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _STREAM_START_LOCK, _apply_state_store_defaults(df.sparkSession):
        return writer.option("checkpointLocation", progress_dir).start()


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, or fails to start, stop the others."""
    with ExitStack() as stack:
        running = []
        for query in queries:
            stack.callback(query.stop)
            running.append(query)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]


def stream_to_table(
    df: DataFrame,
    table: Table,
    every: str | None = None,
    write_batch: WriteBatch | None = None,
    stateful_mode: str | None = None,
) -> DataFrame:
    """Write a stream to a table, appending by default, and return the table's contents."""
    out_dir, _, table_name = table.path.rpartition("/")
    write_fn = write_batch or table.append
    await_streams(
        [
            start_stream(
                df,
                get_checkpoint_dir(out_dir, table_name),
                write_fn,
                every,
                stateful_mode,
            )
        ]
    )
    return table.read()


@contextmanager
def counted_run(spark: SparkSession, progress_dir: str) -> Iterator[int]:
    """Yield the job's run number, starting at 1. A retry reuses the failed run's number."""
    marker_dir = f"{progress_dir}-runs"
    run_no = len(folders.list_names(spark, marker_dir)) + 1
    yield run_no
    folders.mark_complete(spark, f"{marker_dir}/{run_no:010d}")


def resolve_start_timestamp(
    spark: SparkSession, start: Instant, progress_dir: str
) -> datetime | None:
    """Resolve where to start reading a topic: ``earliest`` (None), ``latest`` or a timestamp.

    ``latest`` is the time the stream first started. It is persisted because a restart must also
    read the records appended while the stream was down.
    """
    if start == "earliest":
        return None
    if start != "latest":
        return as_instant(start)
    marker_dir = f"{progress_dir}-start"
    if not folders.list_names(spark, marker_dir):
        folders.mark_complete(
            spark,
            f"{marker_dir}/{datetime.now(timezone.utc):{_START_TIMESTAMP_FORMAT}}",
        )
    return as_instant(folders.list_names(spark, marker_dir)[0])


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at startup."""
    default_config = STATE_STORE_CONFIG | {
        SHUFFLE_SETTING: str(get_shuffle_partitions(spark))
    }
    unset_keys = [key for key in default_config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, default_config[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
