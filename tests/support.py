"""Test helpers for writing small datasets, running reference SQL and comparing results."""

import importlib.util
import math
import uuid
from collections.abc import Callable, Container, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from viewtide.functions.times import as_instant
from viewtide.jobs import JOBS
from viewtide.sources.datasets import SCHEMAS


def make_timestamp(time_of_day: str, day: int = 10) -> datetime:
    """Return a UTC timestamp on the given day of March 2025."""
    return as_instant(f"2025-03-{day:02d}T{time_of_day}")


def append_rows(
    data_dir: Path | str, name: str, rows: Iterable[dict] | pa.Table
) -> str:
    """Append one Parquet file to a dataset. Missing fields are written as null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
    dataset_dir = Path(data_dir) / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    # Spark skips hidden files, so a running stream never reads a partially written file.
    pq.write_table(rows, dataset_dir / ".arriving")
    (dataset_dir / ".arriving").rename(dataset_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def get_reference_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job in its sibling ``_sql`` module, if any."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_sql(
    query: str, data_dir: Path | str, extra_tables: Container[str] = ()
) -> pa.Table:
    """Run a DuckDB query over the declared datasets and ``extra_tables`` in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS or path.stem in extra_tables:
                file_glob = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')"
                )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and small float differences."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, row, expected_row)
        ), f"\n   found {row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_peak_execution_memory(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the highest peak execution memory of any stage, in bytes.

    Execution memory is what the stage's tasks use for sorts, aggregations and joins.
    """
    return max(
        stage.peakExecutionMemory() for stage in _run_and_get_stages(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total rows scanned. A cached batch counts as one row."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    stages = map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    executed_ids = (
        stage.stageId for stage in stages if stage and stage.numCompletedTasks
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in executed_ids
    ]


# Force large-data code paths on small tables: no broadcasts, many partitions, salts and batches.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.viewtide.broadcastBytes": -1,
    "spark.viewtide.rowsPerSalt": 7,
    "spark.viewtide.filesPerBatch": 1,
}


def _normalize_value(value):
    return as_instant(value) if isinstance(value, datetime) else value


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def _sort_key(row: tuple) -> tuple:
    """Build a key that sorts by non-float values, nulls first, using floats only to break ties."""
    exact_keys = [
        (
            (0, "")
            if value is None or isinstance(value, float)
            else (1, _to_sortable(value))
        )
        for value in row
    ]
    return exact_keys, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _to_sortable(value):
    return repr(value) if isinstance(value, (dict, list)) else value
