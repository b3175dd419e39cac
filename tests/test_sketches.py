"""Test sketch estimates against exact counts and ranks."""

import numpy as np
import pytest

from tests.builders import make_snapshot
from tests.support import append_rows, make_timestamp, collect_sorted_rows, run_sql
from viewtide.plans import sketches
from viewtide.plans.sketches_sql import ENGAGEMENT_RATIOS, EXACT_TRACKED_COUNTS


@pytest.fixture(params=["large", "rough"])
def folder(request, samples, rough_dir) -> str:
    return rough_dir if request.param == "rough" else str(samples / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, folder):
    approx_rows = collect_sorted_rows(sketches.approx_tracked_counts(spark, folder))
    exact_rows = collect_sorted_rows(run_sql(EXACT_TRACKED_COUNTS, folder))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_persisted_sketches_retain_counts_without_source_snapshots(spark, tmp_path):
    for day, video_ids in ((1, "abc"), (2, "cd")):
        snapshots = [
            make_snapshot(video_id, make_timestamp("10:00", day))
            for video_id in video_ids
        ]
        data_dir = append_rows(tmp_path / f"day{day}", "snapshots", snapshots)
        counts_df = sketches.approx_tracked_counts(spark, data_dir, tmp_path)
    assert collect_sorted_rows(counts_df.filter("grain = 'all'")) == [
        ("all", None, 5, 4, 1)
    ]


@pytest.mark.parametrize("late_folder", ["feed", "elsewhere"])
def test_late_snapshot_updates_hourly_sketch_and_retry_is_idempotent(
    spark, tmp_path, late_folder
):
    snapshots = [
        make_snapshot(f"video{i}", make_timestamp("10:00")) for i in range(100)
    ]
    sketches.approx_tracked_counts(
        spark, append_rows(tmp_path / "feed", "snapshots", snapshots), tmp_path
    )
    late_dir = append_rows(
        tmp_path / late_folder,
        "snapshots",
        [make_snapshot("late", make_timestamp("10:30"))],
    )
    for _ in range(2):
        counts_df = sketches.approx_tracked_counts(spark, late_dir, tmp_path)
        assert set(collect_sorted_rows(counts_df, "data_points", "approx_videos")) == {
            (101, 101)
        }


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    categories = collect_sorted_rows(run_sql(ENGAGEMENT_RATIOS, folder))
    exact_ratios = {name: np.array(ratios) for name, ratios in categories}
    approx_rows = collect_sorted_rows(
        sketches.approx_engagement_quantiles(spark, folder)
    )
    assert [row[:2] for row in approx_rows] == [
        (name, len(ratios)) for name, ratios in exact_ratios.items()
    ]
    for category, row_count, *estimates in approx_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (exact_ratios[category] < estimate).sum() <= (
                quantile + 0.005
            ) * row_count + 1
            assert (exact_ratios[category] <= estimate).sum() >= (
                quantile - 0.005
            ) * row_count - 1
