"""Test models against held-out rows, simple baselines and synthetic data with known patterns."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_snapshot
from tests.support import (
    append_rows,
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
)
from viewtide import defaults, schemas
from viewtide.functions.times import as_instant, hours_between, read_time
from viewtide.models.categories import classify_video_category
from viewtide.models.forecast import forecast_first_day_views
from viewtide.models.forecast_sql import FIRST_DAYS
from viewtide.models.inflation import suspicious_engagement
from viewtide.models.segments import segment_channels
from viewtide.sources.datasets import read_dataset


def test_forecast_beats_no_growth_baseline_on_held_out_videos(spark, sample_dir):
    forecast_df = forecast_first_day_views(spark, sample_dir)
    assert_same_rows(
        forecast_df.drop("predicted_views"), run_sql(FIRST_DAYS, sample_dir)
    )
    early, actual, predicted = np.log(
        [row[1:] for row in collect_sorted_rows(forecast_df.dropna())]
    ).T
    assert len(actual) >= 30
    assert np.abs(predicted - actual).mean() <= 0.4 * np.abs(early - actual).mean()


def test_forecasts_are_finite_and_positive_on_dirty_data(spark, rough_dir):
    forecast_df = forecast_first_day_views(spark, rough_dir)
    assert_same_rows(
        forecast_df.drop("predicted_views"), run_sql(FIRST_DAYS, rough_dir)
    )
    assert all(
        0 < views < float("inf")
        for (views,) in collect_sorted_rows(forecast_df, "predicted_views")
    )


def test_forecast_ignores_later_counters_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    expected_df = forecast_first_day_views(spark, sample_dir, tmp_path).drop(
        "actual_views"
    )
    snapshots_df = read_dataset(spark, sample_dir, "snapshots")
    is_scored = F.col("video_id").isin(
        [video_id for (video_id,) in collect_sorted_rows(expected_df, "video_id")]
    )
    is_after_cutoff = is_scored & (
        hours_between(read_time("published_at"), "polled_at") > 6
    )
    views = F.col("statistics.view_count") * F.when(is_after_cutoff, 50).otherwise(1)
    altered_df = snapshots_df.withColumn(
        "statistics", F.col("statistics").withField("view_count", views)
    )

    data_dir = append_rows(tmp_path / "altered", "snapshots", altered_df.toArrow())
    assert_same_rows(
        forecast_first_day_views(spark, data_dir).drop("actual_views"), expected_df
    )
    data_dir = append_rows(
        tmp_path / "new", "snapshots", altered_df.filter(is_scored).toArrow()
    )
    reloaded_df = forecast_first_day_views(spark, data_dir, tmp_path, train=False)
    assert_same_rows(reloaded_df.drop("actual_views"), expected_df)


def test_forecast_with_single_training_example(spark, tmp_path):
    snapshots = [
        make_snapshot("old", make_timestamp("05:00"), 100),
        make_snapshot("old", make_timestamp("20:00"), 300),
        make_snapshot(
            "new", make_timestamp("00:00", 12), 7, published_at="2025-03-12T00:00:00Z"
        ),
    ]
    forecast_df = forecast_first_day_views(
        spark, append_rows(tmp_path, "snapshots", snapshots)
    )
    assert collect_sorted_rows(forecast_df) == [("new", 7, None, pytest.approx(21))]


def test_classifier_beats_majority_class_baseline_on_held_out_videos(spark, sample_dir):
    predictions = collect_sorted_rows(
        classify_video_category(spark, sample_dir).dropna()
    )
    majority_count = max(Counter(actual for _, actual, _ in predictions).values())
    assert len(predictions) >= 100
    error_count = sum(actual != predicted for _, actual, predicted in predictions)
    assert error_count <= 0.7 * (len(predictions) - majority_count)


def test_classifier_ignores_case_and_held_out_labels_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    expected_df = classify_video_category(spark, sample_dir, tmp_path).drop(
        "actual_category"
    )
    is_before_cutoff = F.col("last_updated") < as_instant(
        defaults.CATEGORY_TRAIN_BEFORE
    )
    altered_df = read_dataset(spark, sample_dir, "videos").withColumns(
        {
            "category_id": F.when(is_before_cutoff, F.col("category_id")).otherwise(
                "other"
            ),
            "title": F.upper("title"),
        }
    )
    data_dir = append_rows(tmp_path / "altered", "videos", altered_df.toArrow())
    assert_same_rows(
        classify_video_category(spark, data_dir).drop("actual_category"), expected_df
    )
    scored_df = altered_df.join(expected_df, "video_id", "left_semi")
    data_dir = append_rows(tmp_path / "new", "videos", scored_df.toArrow())
    reloaded_df = classify_video_category(spark, data_dir, tmp_path, train=False)
    assert_same_rows(reloaded_df.drop("actual_category"), expected_df)


@pytest.mark.parametrize("known, predicted", [("7", "7"), ("", None)])
def test_classifier_handles_missing_text(spark, tmp_path, known, predicted):
    example = {
        "video_id": "a",
        "category_id": known,
        "last_updated": make_timestamp("00:00", 1),
    }
    videos = [example, {"video_id": "b"}]
    result_df = classify_video_category(spark, append_rows(tmp_path, "videos", videos))
    assert collect_sorted_rows(result_df.filter("video_id = 'b'")) == [
        ("b", None, predicted)
    ]


def test_classifier_uses_rare_terms_in_large_vocabulary(spark, tmp_path):
    common_text = " ".join(f"w{i}" for i in range(140_000))
    examples = (
        [("1", common_text), ("2", common_text)] * 2
        + [("1", "")] * 3
        + [("2", "rare scarce")] * 2
    )
    videos = [
        {
            "video_id": str(n),
            "category_id": label,
            "title": text,
            "last_updated": make_timestamp("00:00", 1),
        }
        for n, (label, text) in enumerate(examples)
    ]
    videos += [{"video_id": "mute"}, {"video_id": "telling", "title": "Rare, scarce"}]
    result_df = classify_video_category(spark, append_rows(tmp_path, "videos", videos))
    assert collect_sorted_rows(result_df) == [
        ("mute", None, "1"),
        ("telling", None, "2"),
    ]


def make_skewed_channels() -> list[dict]:
    """Build channels where 90% have identical counters, so three of four initial centers coincide."""
    rng = random.Random(4)
    counters = [(0, 0, 0)] * 540 + [
        [rng.randrange(10**n) for n in (6, 3, 9)] for _ in range(60)
    ]
    counters += [(None, 1, 1), (1, -1, 1)]
    columns = schemas.CHANNEL_COUNTERS.names
    return [
        {"channel_id": f"c{n}", **dict(zip(columns, row))}
        for n, row in enumerate(counters)
    ]


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1", "lopsided"])
def test_kmeans_segments_converge_and_are_no_worse_than_quartiles(
    spark, samples, tmp_path, data
):
    is_skewed = data == "lopsided"
    data_dir = (
        append_rows(tmp_path, "channels", make_skewed_channels())
        if is_skewed
        else samples / data
    )
    valid_channels = run_sql(
        """SELECT channel_id, subscriber_count, video_count, view_count FROM channels
        WHERE subscriber_count >= 0 AND video_count >= 0 AND view_count >= 0""",
        data_dir,
    )
    result = collect_sorted_rows(segment_channels(spark, data_dir))
    assert [row[0] for row in result] == [
        row[0] for row in collect_sorted_rows(valid_channels)
    ]
    points = np.log1p([row[1:] for row in collect_sorted_rows(valid_channels)])
    segments = np.array([row[1] for row in result])
    centers = np.array([row[1:] for row in sorted({row[1:] for row in result})])

    assert sorted(set(segments)) == [0, 1, 2, 3] and len(centers) == 4
    distances = np.linalg.norm(points[:, None] - centers, axis=2)
    assert (
        distances[np.arange(len(points)), segments] <= distances.min(axis=1) + 1e-9
    ).all()
    for segment, center in enumerate(centers):
        assert np.linalg.norm(points[segments == segment].mean(axis=0) - center) <= 0.02

    sorted_points = points[np.argsort(points[:, 0], kind="stable")]
    quartiles = 4 * np.arange(len(points)) // len(points)
    groups = [sorted_points[quartiles == quartile] for quartile in range(4)]
    baseline_cost = sum(group.var(axis=0).sum() * len(group) for group in groups)
    assert (distances.min(axis=1) ** 2).sum() <= baseline_cost


def test_fewer_distinct_channels_than_segments(spark, tmp_path):
    counters = [
        dict.fromkeys(schemas.CHANNEL_COUNTERS.names, count)
        for count in (5, 5, 5, 5, 5, 900)
    ]
    channels = [{"channel_id": f"c{i}", **row} for i, row in enumerate(counters)]
    result_df = segment_channels(spark, append_rows(tmp_path, "channels", channels))
    assert collect_sorted_rows(result_df, "segment") == [(0,)] * 5 + [(1,)]


def test_flags_inflated_engagement_but_not_benign_anomalies(spark, tmp_path):
    rng = random.Random(8)

    def make_history(
        video_id,
        hourly_views=2_000,
        view_factor=1,
        like_factor=1,
        comment_factor=1,
        burst_views=0,
    ):
        like_rate = 0.04 * rng.uniform(0.6, 1.6) * like_factor
        comment_rate = 0.005 * rng.uniform(0.6, 1.6) * comment_factor
        for hour in range(1, 11):
            organic_views = hourly_views * hour
            reported_views = organic_views * view_factor + (
                burst_views if hour > 5 else 0
            )
            reactions = int(organic_views * like_rate), int(
                organic_views * comment_rate
            )
            yield make_snapshot(
                video_id,
                make_timestamp("00:00") + timedelta(hours=hour),
                reported_views,
                *reactions,
            )

    snapshots = [row for i in range(150) for row in make_history(f"honest{i}")]
    snapshots += [
        *make_history("views", view_factor=30),
        *make_history("likes", like_factor=12),
        *make_history("comments", comment_factor=40),
    ]
    snapshots += [
        *make_history("burst", burst_views=15_000),
        *make_history("hidden", like_factor=0),
        *make_history("tiny", 3, like_factor=8),
    ]
    snapshots += [
        make_snapshot("honest0", make_timestamp("05:30"), 0),
        make_snapshot("honest1", make_timestamp("05:30"), 10_000, 0),
    ]
    append_rows(tmp_path, "video_history", snapshots[::2])
    scores_df = suspicious_engagement(
        spark, append_rows(tmp_path, "snapshots", snapshots[1::2])
    )
    assert scores_df.count() == 156
    assert collect_sorted_rows(
        scores_df.filter("suspicious"), "video_id", "suspect"
    ) == [
        ("burst", "views"),
        ("comments", "comments"),
        ("likes", "likes"),
        ("views", "views"),
    ]
