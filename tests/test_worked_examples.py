"""Report tests on small, hand-computed examples covering ties, nulls and range boundaries."""

import math
from datetime import timedelta

import pytest
from pytest import approx

from tests.builders import make_poll_responses, make_log_record, make_snapshot
from tests.support import append_rows, make_timestamp, collect_sorted_rows
from viewtide.jobs import JOBS
from viewtide.sources.topics import PROCESSING_TOPIC, RAW_TOPIC

HOUR_US = 3_600_000_000


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        job_name: str, options: dict | None = None, **datasets: list[dict]
    ) -> list[tuple]:
        for name, rows in datasets.items():
            append_rows(tmp_path, name, rows)
        return collect_sorted_rows(JOBS[job_name](spark, tmp_path, **options or {}))

    return run_job


def table(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def test_top_channels_are_ranked_by_mean_hourly_engagement(run):
    polls = [
        ("B", "10:00", 100, 10),
        ("B", "10:59:59", 100, 40),
        ("B", "11:00", 200, 150),
    ]
    polls += [("A", "10:00", 10, 5), ("a", "10:00", 0, 9), ("lost", "10:00", "1.2K", 1)]
    rows = [
        row
        for poll_id, (title, time_str, views, likes) in enumerate(polls)
        for row in make_poll_responses(
            poll_id, "v", make_timestamp(time_str), views, likes, title
        )
    ]
    assert run("responses_to_top_channels", api_responses=rows) == [
        ("A", 1, 0.5, 5.0, 10.0, 1),
        ("B", 2, 0.5, 87.5, 150.0, 3),
        ("a", 3, 0.0, 9.0, 0.0, 1),
    ]


def test_search_scores_by_term_frequency_and_length_and_breaks_ties_by_id(run):
    titles = [
        ("b", "Café"),
        ("a", "CAFE"),
        ("c", "cafe cafe au lait"),
        ("d", "tea time"),
    ]
    videos = table("video_id title", *titles, ("e", "???"), ("f", None))
    terms = table("term_id phrase", (1, "café cafe"), (2, "nothing"))
    idf = math.log(1 + 1.5 / 3.5)
    assert run("search_ranked", videos=videos, search_terms=terms) == [
        (1, "a", 1, approx(idf * 2.2 / 1.75)),
        (1, "b", 2, approx(idf * 2.2 / 1.75)),
        (1, "c", 3, approx(idf * 4.4 / 4.1)),
    ]


def test_search_terms_match_last_received_title(run):
    snapshots = [
        make_snapshot("a", make_timestamp("11:00"), 500, title="old"),
        make_snapshot(
            "a",
            make_timestamp("10:00"),
            200,
            title="Red fox",
            received_at=make_timestamp("12:00"),
        ),
        make_snapshot("a", make_timestamp("09:00"), 0, title="old"),
        make_snapshot("b", make_timestamp("10:00"), None, title="fox hole"),
        make_snapshot(None, make_timestamp("10:00"), title="fox"),
    ]
    terms = table("term_id phrase", (1, "red FOX"), (2, "hole"), (3, "old"))
    assert run("search_term_performance", snapshots=snapshots, search_terms=terms) == [
        (1, 2, 1, 4, 300),
        (2, 1, 0, 1, 0),
        (3, 0, 0, 0, 0),
    ]


def test_overview_range_bounds_are_inclusive(run):
    channel_stats = table(
        "doc_no channel_id written_at video_count avg_engagement avg_likes",
        (1, None, "2025-03-07T12:00:00Z", None, math.nan, -1.5),
        (2, "a", "2025-03-07T10:00:00", 3, 0.5, None),
        (3, "a", "2025-03-07T09:59:59.999999", -1, 0.25, 7.0),
        (4, "b", "2025-03-04T12:00:00.0Z", 5, None, None),
        (5, "late", "2025-03-07T12:00:00.000001Z", 9, 9.0, 9.0),
        (6, "unreadable", "2025-03-07 11:00:00", 9, 9.0, 9.0),
    )
    assert run(
        "overview_by_hours",
        {"now": make_timestamp("12:00", day=7)},
        channel_stats=channel_stats,
    ) == [
        (1, 0, 0, None, -1),
        (2, 1, 3, 0.5, -1),
        *((hours, 1, 2, 0.375, 2) for hours in range(3, 72)),
        (72, 2, 7, 0.375, 2),
    ]


def test_drilldown_resolves_title_to_earliest_matching_channel(run):
    start = "2025-03-06T12:00:00"
    end = "2025-03-07T12:00:00Z"
    channel_stats = table(
        "doc_no channel_title channel_id written_at",
        (2, "T", "other", start),
        (1, "T", "c", start),
        (0, "T", "too early", "2025-03-06T11:59:59"),
        (3, "U", "c", end),
        (4, "V", None, start),
        (5, "V", "c", end),
    )
    video_stats = table(
        "doc_no channel_id polled_at",
        (8, "c", end),
        (7, "c", end),
        (9, "c", "soon"),
        (6, "d", end),
    )
    now = make_timestamp("12:00", day=7)
    assert run(
        "channel_drilldown",
        {"now": now},
        channel_stats=channel_stats,
        video_stats=video_stats,
    ) == [
        (title, "c", doc_no, point_no, None, None, None, now)
        for title in "TU"
        for point_no, doc_no in ((1, 7), (2, 8))
    ]


def test_index_drift_compares_latest_document_with_null_safe_equality(run):
    hour = "2025-03-05T10:00:00"
    documents = table(
        "doc_no video_id window_start title total_views",
        (1, "a", hour, "T", "1"),
        (2, "a", f"{hour}.5Z", "T", " +7 "),
        (3, "b", hour, None, "many"),
        (4, "c", hour, "t", "7"),
        (5, "d", hour, "T", "7"),
        (6, "e", "pending", "T", "7"),
    )
    indexed_rows = [("a", "T", 7), ("b", None, None), ("c", "T", 7), ("e", "T", 7)]
    index = table(
        "doc_id title total_views",
        *((f"{v}_{hour}Z", *rest) for v, *rest in indexed_rows),
    )
    drift = run("index_drift", video_windows=documents, video_analytics=index)
    assert [row[1:] for row in drift] == [
        ("same", 7, 7),
        ("same", None, None),
        ("differs", 7, 7),
        ("source_only", 7, None),
        ("index_only", None, 7),
    ]


def test_topics_are_reconciled_by_video_id_and_timestamp_string(run):
    record_counts = {
        "fine": (1, 1),
        "lost": (0, 2),
        "stuck": (1, 0),
        "twice": (2, 2),
        7: (1, 0),
    }
    records = [
        make_log_record(topic, make_snapshot(video_id, make_timestamp("10:00")))
        for video_id, counts in record_counts.items()
        for topic, count in zip((RAW_TOPIC, PROCESSING_TOPIC), counts)
        for _ in range(count)
    ]
    records += [
        make_log_record("elsewhere", make_snapshot("fine", make_timestamp("10:00")))
    ]
    assert run("reconcile_topics", topic_records=records) == [
        ("lost", "2025-03-10T10:00:00", 0, 2, "missing_in_raw"),
        ("stuck", "2025-03-10T10:00:00", 1, 0, "missing_in_processing"),
        ("twice", "2025-03-10T10:00:00", 2, 2, "repeated"),
    ]


def test_ingest_lag_of_exactly_zero_or_one_hour_is_on_time(run):
    received_at = make_timestamp("10:59:59")
    snapshots = [
        make_snapshot(
            "a", received_at - timedelta(microseconds=lag_us), received_at=received_at
        )
        for lag_us in (-1, 0, HOUR_US, HOUR_US + 1)
    ]
    snapshots += [
        make_snapshot("a", None, received_at=ts)
        for ts in (received_at, make_timestamp("11:00"))
    ]
    assert run("ingest_lag", snapshots=snapshots) == [
        (make_timestamp("10:00"), 5, 1, 1, 1, 0, HOUR_US + 1, HOUR_US + 1),
        (make_timestamp("11:00"), 1, 1, 0, 0, None, None, None),
    ]


def test_deltas_merge_duplicate_timestamps_and_propagate_nulls(run):
    history = [
        make_snapshot("a", make_timestamp("10:00"), 100, None, 5),
        make_snapshot("a", make_timestamp("10:00"), 90, 10, 5),
        make_snapshot("a", make_timestamp("10:30"), 130, 9, None),
        make_snapshot("a", make_timestamp("12:30"), 130, None, 1),
        make_snapshot(None, make_timestamp("10:00")),
    ]
    assert run("counter_deltas", video_history=history) == [
        ("a", make_timestamp("10:00"), None, None, None, None, None, False),
        (
            "a",
            make_timestamp("10:30"),
            make_timestamp("10:00"),
            30,
            -1,
            None,
            60.0,
            True,
        ),
        (
            "a",
            make_timestamp("12:30"),
            make_timestamp("10:30"),
            0,
            None,
            None,
            0.0,
            False,
        ),
    ]


def test_reverted_title_starts_new_validity_period(run):
    titles = [
        ("10:00", "A"),
        ("11:00", "a"),
        ("11:00", "A"),
        ("12:00", None),
        ("09:00", "A"),
    ]
    snapshots = [
        make_snapshot("v", make_timestamp(time_str), title=title)
        for time_str, title in titles
    ]
    assert run("title_history", snapshots=snapshots) == [
        ("v", 1, "A", make_timestamp("09:00"), make_timestamp("11:00"), 2),
        ("v", 2, "a", make_timestamp("11:00"), make_timestamp("11:00"), 1),
        ("v", 3, "A", make_timestamp("11:00"), None, 1),
    ]


def test_growth_curve_fits_square_root_growth_exactly(run):
    views_by_video = {
        "root": {"00:00": 7, "01:00": 100, "04:00": 200, "16:00": 400},
        "flat": {"01:00": 5, "02:00": 5, "03:00": 5},
        "brief": {"01:00": 1, "01:30": 2, "01:59:59": 3},
        "sparse": {"01:00": 1, "05:00": 2, "09:00": 0},
    }
    snapshots = [
        make_snapshot(v, make_timestamp(time_str), n)
        for v, series in views_by_video.items()
        for time_str, n in series.items()
    ]
    snapshots += [
        make_snapshot(
            "root", make_timestamp("04:00"), 150, published_at="2025-03-10T00:30:00"
        )
    ]
    assert run("growth_curve_fit", snapshots=snapshots) == [
        ("root", 3, approx(0.5), approx(400))
    ]


def test_retitle_effect_compares_six_hours_before_and_after(run):
    history = [
        ("03:59", 1, "A"),
        ("04:00", 100, "A"),
        ("10:10", 150, "B"),
        ("10:20", 160, "C"),
    ]
    history += [("16:59", 760, "C"), ("17:00", 9_999, "C")]
    snapshots = [
        make_snapshot("v", make_timestamp(time_str), views, title=title)
        for time_str, views, title in history
    ]
    snapshots += [
        make_snapshot("w", make_timestamp("10:00"), title=title) for title in "AB"
    ]
    assert run("retitle_effects", snapshots=snapshots) == [
        ("v", make_timestamp("10:00"), "C", 10.0, 100.0),
        ("w", make_timestamp("10:00"), "B", None, None),
    ]


@pytest.mark.parametrize("quota", [3, 5_000])
def test_poll_plan_prioritizes_stale_fast_growing_video(run, quota):
    snapshots = [
        make_snapshot("forgotten", make_timestamp("10:00", day=1), 1),
        make_snapshot("forgotten", make_timestamp("10:00"), 1_000),
        make_snapshot("forgotten", make_timestamp("12:00"), 3_000),
        make_snapshot(
            "new",
            make_timestamp("10:00", day=15),
            8_000,
            published_at="2025-03-15T06:00:00Z",
        ),
        make_snapshot("fresh", make_timestamp("09:00", day=15), 100),
        make_snapshot("fresh", make_timestamp("11:00", day=15), 700),
        make_snapshot("future", make_timestamp("12:01", day=15)),
    ]
    options = {"now": make_timestamp("12:00", day=15), "quota": quota}
    assert run("plan_next_polls", options, snapshots=snapshots) == [
        ("forgotten", make_timestamp("12:00"), 1_000.0, 120_000.0, 1),
        ("fresh", make_timestamp("11:00", day=15), 300.0, 300.0, 3),
        ("new", make_timestamp("10:00", day=15), 2_000.0, 4_000.0, 2),
    ]
