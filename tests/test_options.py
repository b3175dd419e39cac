"""Test non-default job options against hand-computed results."""

from tests.builders import make_snapshot
from tests.support import append_rows, make_timestamp, collect_sorted_rows
from viewtide.plans import growth, history, search, windows


def test_channel_hourly_with_six_hour_windows(spark, tmp_path):
    views = {"05:59": 10, "06:00": 100, "11:59": 300}
    append_rows(
        tmp_path,
        "snapshots",
        [make_snapshot("a", make_timestamp(time), n) for time, n in views.items()],
    )
    result_df = windows.channel_hourly(spark, tmp_path, hours=6)
    assert collect_sorted_rows(
        result_df, "window_start", "window_end", "avg_views"
    ) == [
        (make_timestamp("00:00"), make_timestamp("06:00"), 10.0),
        (make_timestamp("06:00"), make_timestamp("12:00"), 200.0),
    ]


def test_hourly_grid_limits_forward_fill_to_carry_hours(spark, tmp_path):
    snapshots = [
        make_snapshot("a", make_timestamp("01:30"), 100),
        make_snapshot("a", make_timestamp("05:00"), 90),
    ]
    append_rows(tmp_path, "video_history", snapshots)
    assert collect_sorted_rows(
        history.hourly_counter_grid(spark, tmp_path, carry_hours=1)
    ) == [
        ("a", make_timestamp("01:00"), 100, None, False),
        ("a", make_timestamp("02:00"), 100, 0, True),
        ("a", make_timestamp("05:00"), 90, -10, False),
    ]


def test_view_spike_must_exceed_factor(spark, tmp_path):
    views_by_video = {"exactly": (10, 20, 30, 40, 60), "above": (10, 20, 30, 40, 61)}
    snapshots = [
        make_snapshot(video_id, make_timestamp(f"0{hour}:00"), views)
        for video_id, counts in views_by_video.items()
        for hour, views in enumerate(counts)
    ]
    append_rows(tmp_path, "snapshots", snapshots)
    spikes_df = growth.view_spikes(spark, tmp_path, min_gain=20, factor=2)
    assert collect_sorted_rows(spikes_df) == [
        ("above", make_timestamp("04:00"), 21, 21.0, 10.0)
    ]


def test_search_term_trends_can_match_on_channel_title(spark, tmp_path):
    common_fields = {"window_start": make_timestamp("10:00"), "engagement_rate": 0.5}
    documents = [
        {
            "doc_id": "1",
            "title": "Café",
            "channel_title": "Other",
            "views_per_hour": 1,
            **common_fields,
        },
        {
            "doc_id": "2",
            "title": "Other",
            "channel_title": "Café TV",
            "views_per_hour": 2,
            **common_fields,
        },
    ]
    append_rows(tmp_path, "video_analytics", documents)
    append_rows(tmp_path, "search_terms", [{"term_id": 7, "phrase": "cafe"}])
    trends_df = search.search_term_trends(spark, tmp_path, field="channel_title")
    assert collect_sorted_rows(trends_df) == [(7, make_timestamp("10:00"), 1, 2.0, 0.5)]
