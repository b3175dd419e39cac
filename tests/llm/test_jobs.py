"""Contract tests for corpus jobs and stages: edge cases, empty tables, extra columns, query plans."""

import random
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_dataframe,
    generate_prose,
    records,
    write_corpus,
)
from tests.support import assert_same_rows
from viewtide.llm import __main__ as command_line
from viewtide.llm import (
    credentials,
    extraction,
    jobs,
    jobs_sql,
    mixing,
    packing,
    repetition,
    sharding,
    substrings,
)
from viewtide.sources.datasets import read_result

# Fake credential used only for testing.
SECRET = "made0up1secret2value"

ROW_PRESERVING_JOBS = (
    jobs.group_near_duplicates,
    jobs.shard_documents,
    jobs.extract_articles,
    jobs.measure_repetition,
    jobs.classify_quality,
    jobs.find_secrets,
    jobs.mix_sources,
    jobs.cut_repeated_passages,
)


def get_function_names(functions) -> list[str]:
    return [function.__name__ for function in functions]


def make_pipeline_documents() -> list[dict]:
    """Build documents: ids 0-99 are clean, 100-119 junk, 120-139 duplicates, and 140 has a secret."""
    rng = random.Random(0)
    clean = [generate_prose(rng, rng.randint(60, 400)) for _ in range(100)]
    junk = [generate_prose(rng, 90).replace(" ", "### ") for _ in range(20)]
    duplicates = [clean[0]] * 10 + [text.replace(" ", "  ") for text in clean[1:11]]
    return documents(
        [
            *clean,
            *junk,
            *duplicates,
            f"{generate_prose(rng, 99)} password={SECRET} and more",
        ]
    )


def make_edge_case_documents() -> list[dict]:
    rows = make_pipeline_documents()[95:105] + documents(
        EDGE_CASE_TEXTS, range(200, 300)
    )
    return (
        rows
        + rows[:2]
        + [{}, {}, rows[3] | {"doc_id": None}, rows[4] | {"text": "another"}]
    )


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory) -> str:
    labels = [{"doc_id": n, "quality": int(n < 100)} for n in range(0, 120, 2)]
    corpus_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(corpus_dir, documents=make_pipeline_documents(), labels=labels)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    rows = make_edge_case_documents()
    pages = [{"page_id": row.get("doc_id"), "html": row.get("text")} for row in rows]
    labels = [row | {"quality": (1, 0, None)[n % 3]} for n, row in enumerate(rows)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=rows, pages=pages, labels=labels
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.mark.parametrize(
    "job", ROW_PRESERVING_JOBS, ids=get_function_names(ROW_PRESERVING_JOBS)
)
def test_jobs_preserve_row_count_on_edge_cases(spark, odd_corpus, job):
    assert len(records(job(spark, odd_corpus))) == len(make_edge_case_documents())


@pytest.mark.parametrize("name", [*jobs.JOBS, "pipeline"])
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert (
        records(jobs.JOBS.get(name, corpus_pipeline.run)(spark, write_corpus(tmp_path)))
        == []
    )


OPERATORS = (
    sharding.shuffle_into_shards,
    extraction.extract_main_text,
    repetition.apply_repetition_rules,
    credentials.scan_secrets,
    mixing.mix_to_targets,
    substrings.remove_repeated_passages,
    packing.pack_documents,
)


@pytest.mark.parametrize("operator", OPERATORS, ids=get_function_names(OPERATORS))
def test_operators_preserve_extra_columns_and_overwrite_output_columns(spark, operator):
    input_columns = {
        "html": F.col("text"),
        "n_tokens": F.lit(9),
        "topic": F.lit(0),
        "cluster": F.lit(0),
    }
    docs = make_dataframe(spark, make_pipeline_documents()[-9:]).withColumns(
        input_columns
    )
    first_pass = operator(with_conflicting_columns(docs))
    second_pass = operator(spark.createDataFrame(first_pass.toArrow()))
    assert second_pass.columns == first_pass.columns
    assert [
        row[name] for row in records(second_pass) for name in CONFLICTING_COLUMN_NAMES
    ] == CONFLICTING_COLUMN_NAMES * 9


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows_and_extra_columns(spark, planted_corpus, name):
    output_columns = dict.fromkeys(
        ("score", "secrets", "redacted", "selected", "n_tokens"), F.lit("own")
    )
    docs = with_conflicting_columns(
        make_dataframe(spark, make_edge_case_documents())
    ).withColumns(output_columns)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, planted_corpus)
    assert (output_rows := records(result))
    if name != corpus_pipeline.STAGES[-1][0]:
        input_rows = records(docs)
        assert result.dtypes == docs.dtypes and all(
            row in input_rows for row in output_rows
        )


def test_each_stage_consumes_previous_stage_output(spark, planted_corpus, tmp_path):
    pieces = records(corpus_pipeline.run(spark, planted_corpus, str(tmp_path)))
    filtered, deduplicated, masked, mixed = (
        index_by_id(read_result(spark, str(tmp_path), name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(filtered) == {*range(100), *range(120, 141)}
    assert set(deduplicated) == {*range(100), 140}
    text = deduplicated[140]["text"].replace(SECRET, "[SECRET]")
    assert masked == deduplicated | {
        140: deduplicated[140] | {"text": text, "n_chars": len(text)}
    }
    assert 20 < len(mixed) < len(masked) and all(
        masked[n] == row for n, row in mixed.items()
    )
    assert {piece["doc_id"] for piece in pieces} == set(mixed)


@pytest.mark.parametrize("name", ["measure_repetition", "cut_repeated_passages"])
def test_jobs_match_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(sample_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    assert_same_rows(jobs.JOBS[name](spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (jobs.shard_documents, "Python|Arrow|Pandas"),
        (jobs.find_secrets, "Python|Arrow|Pandas"),
        (jobs.extract_articles, "Exchange|EvalPython.*EvalPython"),
        (jobs.measure_repetition, "Exchange|EvalPython.*EvalPython"),
        (jobs.classify_quality, "Exchange|EvalPython.*EvalPython"),
    ],
)
def test_query_plans_avoid_unnecessary_shuffles_and_udfs(
    spark, planted_corpus, capsys, job, absent
):
    job(spark, planted_corpus).explain()
    assert not re.search(absent, capsys.readouterr().out, re.DOTALL)


def test_cli_runs_job(spark, planted_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("viewtide.cli.build_session", lambda: spark)
    output_path = str(tmp_path / "places")
    command_line.main(
        ["shard_documents", planted_corpus, "--shards", "3", "--save", output_path]
    )
    assert sorted(
        spark.read.parquet(output_path).groupBy("shard").count().collect()
    ) == [(shard, 47) for shard in range(3)]
