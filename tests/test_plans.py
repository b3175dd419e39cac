"""Test that query plans prune scans, decode payloads once and reduce skewed groups pre-shuffle."""

import re

import pytest

from tests.builders import make_snapshot
from tests.support import (
    append_rows,
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    settings,
    get_reference_sql,
    measure_peak_execution_memory,
)
from viewtide.jobs import JOBS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, condition",
    [
        ("top_channels", "GreaterThanOrEqual(written_at,2025-03-06T12:00:00)"),
        ("engagement_histogram", "LessThanOrEqual(polled_at,"),
        ("parse_snapshots", "EqualTo(topic,stats_for_processing)"),
        ("duration_seconds", "EqualTo(endpoint,videos)"),
        ("trending_videos", "GreaterThan(statistics.view_count,0)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    assert condition in "".join(re.findall("PushedFilters: .*", plan_of(name)))


@pytest.mark.parametrize(
    "name",
    [
        "stale_overwrites",
        "videos_as_of",
        "channel_daily_growth",
        "video_window_metrics",
    ],
)
def test_unused_columns_are_pruned(plan_of, name):
    read_schemas = "".join(re.findall("ReadSchema: .*", plan_of(name)))
    assert "polled_at" in read_schemas
    assert not re.search("description|thumbnails|favorite_count", read_schemas)


@pytest.mark.parametrize("name", ["parse_snapshots", "reconcile_topics"])
def test_payload_is_decoded_once(plan_of, name):
    assert plan_of(name).count("from_json(StructField") == 1


@pytest.mark.parametrize(
    "name", ["videos_as_of", "trending_videos", "channel_top_videos"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["stream_newest_video_state", "upsert_videos"])
def test_deduplication_avoids_sorting_full_rows_of_stale_snapshots(
    spark, tmp_path, name
):
    poll_count, description = 4_000, "x" * 100_000
    rows = (
        make_snapshot("ab"[n % 2], make_timestamp("10:00"), n, description=description)
        for n in range(poll_count)
    )
    data_dir = append_rows(tmp_path, "snapshots", rows)

    def run_job() -> None:
        latest_rows = collect_sorted_rows(
            JOBS[name](spark, data_dir), "video_id", "view_count"
        )
        assert latest_rows == [("a", poll_count - 2), ("b", poll_count - 1)]

    assert (
        measure_peak_execution_memory(spark, run_job)
        < poll_count * len(description) / 2
    )


@pytest.mark.parametrize("name", ["video_window_metrics", "engagement_histogram"])
def test_all_window_sizes_share_one_scan(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1


@pytest.mark.parametrize(
    "name",
    [
        "flatten_snapshots",
        "enrich_with_channel",
        "analyze_titles",
        "prepare_video_documents",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(r"partitioning\(|Python|Pandas", plan_of(name))


def test_materialized_rows_join_back_to_source_with_aqe_disabled(spark, rough_dir):
    name = "search_term_trends"
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert_same_rows(
            JOBS[name](spark, rough_dir), run_sql(get_reference_sql(name), rough_dir)
        )
