"""Tests for table upserts, failed and retried writes, compaction and on-disk layout."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, append_rows, collect_sorted_rows, settings
from viewtide import schemas
from viewtide.session import resolve_output_folder, run_together, get_shared_folder
from viewtide.sources import folders, tables
from viewtide.sources.datasets import read_dataset, read_result, write_result
from viewtide.sources.tables import KeyedTable, Table

SCHEMA = schemas.build_struct(key=schemas.STRING, value=schemas.LONG)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"])


def test_missing_or_new_table_reads_as_empty(keyed):
    assert not keyed.exists() and collect_sorted_rows(keyed.read()) == []
    keyed.create_if_absent()
    assert keyed.exists() and collect_sorted_rows(keyed.read()) == []
    assert keyed.read().schema == SCHEMA


@pytest.mark.parametrize("partition_by", [None, "key"])
@pytest.mark.parametrize(
    "condition, expected", [("true", 2), ("false", 0), ("value > 9", 0)]
)
def test_copied_rows_are_counted_during_write(
    spark, tmp_path, rows, partition_by, condition, expected
):
    first, second = (
        Table(spark, str(tmp_path), SCHEMA, partition_by) for _ in range(2)
    )
    for table in (first, second):
        table.create_if_absent(
            rows(("a", 1), (None, None)).filter(condition).distinct()
        )
    assert (first.rows_copied(), second.rows_copied()) == (expected, None)


def test_upsert_replaces_all_rows_for_matching_key(keyed, rows):
    keyed.create_if_absent(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    keyed.upsert(rows(("a", 5), (None, 6), ("c", 7)))
    keyed.upsert(rows(("c", 8), ("c", 9)))
    keyed.create_if_absent(rows(("z", 0)))
    assert collect_sorted_rows(keyed.read()) == [
        (None, 6),
        ("a", 5),
        ("b", 3),
        ("c", 8),
        ("c", 9),
    ]


@pytest.mark.parametrize("precedence", [(), ("value",)])
def test_random_upserts_match_reference_dict_and_compact_commits(
    spark, tmp_path, rows, monkeypatch, precedence
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 4)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"], precedence=precedence)
    rng, expected = random.Random(2), {}
    for batch_id in range(12):
        batch = {key: rng.randrange(5) for key in rng.sample("abcdefgh", 3)}
        for _attempt in range(2):
            table.upsert(rows(*batch.items()), label=f"batch{batch_id}")
        for key, value in batch.items():
            expected[key] = max(value, expected.get(key, 0)) if precedence else value
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    superseded = table.superseded_folders()
    assert len(list(tmp_path.iterdir())) - len(superseded) == 3
    assert not any(
        name in file for file in table.read().inputFiles() for name in superseded
    )
    table.compact()
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


@pytest.mark.parametrize("precedence", [(), ("value",)])
def test_read_scans_oldest_commit_once(spark, tmp_path, rows, capsys, precedence):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"], precedence=precedence)
    for value, label in enumerate(["oldest", "second", "third"]):
        table.upsert(rows(("a", value)), label)
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": 10_000}
    ):
        table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("-oldest") == 1 and plan.count("Join") <= 1


def test_merge_rewrites_table_and_reports_action_per_row(keyed, rows):
    merged_df = keyed.merge(rows(("a", 3), ("c", 4)), start=rows(("a", 1), (None, 2)))
    assert collect_sorted_rows(merged_df) == [
        (None, 2, "kept"),
        ("a", 3, "updated"),
        ("c", 4, "inserted"),
    ]
    assert collect_sorted_rows(keyed.read()) == [(None, 2), ("a", 3), ("c", 4)]
    assert set(keyed.read().inputFiles()) == set(merged_df.inputFiles())


def test_append_is_idempotent_per_label_even_after_compaction(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="key")
    table.append(rows(("a", 1), (None, 2)), "first")
    table.append(rows(("a", 1)), "second")
    table.append(rows(("a", 1)), "first")
    table.compact()
    table.append(rows(("a", 1)), "second")
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 1), ("a", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(rows(("a", 1)), "../elsewhere")


@pytest.mark.parametrize(
    "write", [KeyedTable.upsert, KeyedTable.merge, KeyedTable.replace]
)
def test_failed_write_leaves_table_unchanged(spark, keyed, rows, write):
    keyed.upsert(rows(("0", 1)))
    failing_col = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error("out of disk")
    )
    with pytest.raises(Exception, match="out of disk"):
        write(
            keyed,
            spark.range(0, 4, 1, 4).select(
                F.col("id").alias("key"), failing_col.alias("value")
            ),
        )
    assert collect_sorted_rows(keyed.read()) == [("0", 1)]
    keyed.upsert(rows(("b", 2)))
    assert collect_sorted_rows(keyed.read()) == [("0", 1), ("b", 2)]


def test_commit_without_completion_marker_is_ignored(keyed, rows, tmp_path):
    keyed.upsert(rows(("a", 1)))
    keyed.upsert(rows(("a", 2)), "cut-short")
    (next(tmp_path.glob("*cut-short")) / folders.DONE_MARKER).unlink()
    assert collect_sorted_rows(keyed.read()) == [("a", 1)]
    keyed.upsert(rows(("a", 2)), "cut-short")
    assert collect_sorted_rows(keyed.read()) == [("a", 2)]


def test_conflicting_write_fails_and_preserves_concurrent_commit(
    keyed, rows, monkeypatch
):
    original_parquet = DataFrameWriter.parquet

    def write_after_concurrent_commit(*args, **kwargs):
        monkeypatch.undo()
        keyed.upsert(rows(("quick", 1)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        keyed.upsert(rows(("slow", 2)))
    assert collect_sorted_rows(keyed.read()) == [("quick", 1)]


def test_reader_keeps_snapshot_when_table_is_replaced(keyed, rows):
    keyed.upsert(rows(("a", 1)))
    original_df = keyed.read()
    keyed.replace(original_df.withColumn("key", F.lit("b")))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(keyed.read())) == (
        [("a", 1)],
        [("b", 1)],
    )


def test_read_result_returns_latest_version(spark, tmp_path, rows):
    write_result(rows(("a", 1)), tmp_path, "report")
    write_result(rows(("b", 2)), tmp_path, "report")
    assert collect_sorted_rows(read_result(spark, tmp_path, "report")) == [("b", 2)]


def test_missing_dataset_error_includes_name(spark, tmp_path):
    append_rows(tmp_path, "videos", [])
    with pytest.raises(FileNotFoundError, match="channels"):
        read_dataset(spark, tmp_path, "channels")


def test_output_defaults_to_unique_folder_on_shared_storage(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first != second
    assert Path(first).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_step_does_not_cancel_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_together(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
