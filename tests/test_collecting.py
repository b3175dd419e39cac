"""Test incremental ingestion from raw API responses to the dashboard, using synthetic responses."""

import pytest

from tests.builders import make_poll_responses, make_log_record, make_snapshot
from tests.support import (
    append_rows,
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
    run_sql,
)
from viewtide.plans import dashboard, documents, messages
from viewtide.sources import folders
from viewtide.sources.datasets import read_dataset, read_result
from viewtide.sources.topics import PROCESSING_TOPIC, SNAPSHOT_TOPICS, open_topics
from viewtide.streaming import analytics, collector, landing, replay, tracking
from viewtide.streaming.landing_sql import LANDED_WITHOUT_IDS


def corrupt_files(dataset_dir) -> None:
    """Overwrite a dataset's files so that any job that rereads them fails."""
    for file in dataset_dir.iterdir():
        file.write_bytes(b"already read")


def read_published_videos(spark, data_dir) -> list[tuple]:
    snapshots_df = messages.decode_snapshots(open_topics(spark, data_dir).read())
    return collect_sorted_rows(snapshots_df, "topic", "video_id")


def test_incremental_batches_update_dashboard_without_rereading_input(spark, tmp_path):
    input_dir = tmp_path / "feed"
    output_dir = tmp_path / "live"
    video_response, channel_response = make_poll_responses(
        2, "b", make_timestamp("10:30"), likes=30
    )

    def run_pipeline(rows: list[dict]) -> list[tuple]:
        collector.collect_snapshots(
            spark, append_rows(input_dir, "api_responses", rows), output_dir
        )
        landing.land_snapshot_stream(spark, output_dir, output_dir)
        documents.load_snapshot_documents(spark, output_dir, output_dir)
        metrics_df = dashboard.refresh_channel_dashboard(
            spark, output_dir, output_dir, now=make_timestamp("11:00")
        )
        return collect_sorted_rows(metrics_df, "total_videos", "avg_likes")

    assert run_pipeline(
        [
            *make_poll_responses(1, "a", make_timestamp("10:00"), likes=10),
            video_response,
        ]
    ) == [(1, 10)]
    corrupt_files(input_dir / "api_responses.parquet")
    assert run_pipeline([channel_response]) == [(2, 20)]
    deduped_df = tracking.stream_drop_redeliveries(spark, output_dir, output_dir)
    assert collect_sorted_rows(deduped_df, "video_id") == [("a",), ("b",)]


def test_failures_persist_and_orphan_or_duplicate_responses_are_ignored(
    spark, tmp_path
):
    failed_response, late_response = make_poll_responses(
        1, "a", make_timestamp("10:00")
    )
    valid_responses, (_, orphan_response) = make_poll_responses(
        2, "b", make_timestamp("10:00")
    ), make_poll_responses(3, "c", make_timestamp("10:00"))
    batches = {
        "monday": [
            failed_response | {"body": None},
            *valid_responses,
            *valid_responses,
            orphan_response,
        ],
        "tuesday": [
            late_response,
            *valid_responses,
            orphan_response,
            *make_poll_responses(4, "d", make_timestamp("10:00")),
        ],
    }
    for day, rows in batches.items():
        input_dir = append_rows(tmp_path / day, "api_responses", rows)
        collector.collect_snapshots(spark, input_dir, tmp_path)
    assert collect_sorted_rows(
        collector.read_recorded_polls(spark, tmp_path), "poll_id", "run_no", "outcome"
    ) == [
        (1, 1, "video_call_failed"),
        (2, 1, "collected"),
        (3, None, "video_call_failed"),
        (4, 2, "collected"),
    ]
    assert read_published_videos(spark, tmp_path) == [
        (t, v) for t in SNAPSHOT_TOPICS for v in "bd"
    ]


@pytest.mark.parametrize("topic", SNAPSHOT_TOPICS)
def test_retry_after_publish_crash_creates_no_duplicates(
    spark, tmp_path, monkeypatch, topic
):
    rows = [
        row
        for poll_id in range(3)
        for row in make_poll_responses(poll_id, "a", make_timestamp("10:00"))
    ]
    input_dir = append_rows(tmp_path / "feed", "api_responses", rows)
    original_move = folders.move_data_files

    def move_and_crash(session, source: str, target: str) -> None:
        original_move(session, source, target)
        assert not target.endswith(topic), "the machine is gone"

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the machine is gone"
    ):
        patch.setattr(folders, "move_data_files", move_and_crash)
        analytics.responses_to_top_channels(spark, input_dir, tmp_path)
    for _ in range(2):
        top_channels_df = analytics.responses_to_top_channels(
            spark, input_dir, tmp_path
        )
        assert collect_sorted_rows(top_channels_df, "video_count") == [(3,)]
    assert len(read_published_videos(spark, tmp_path)) == 6


def test_poll_is_finalized_in_the_run_that_completes_it(spark, tmp_path):
    before_boundary, at_boundary, after_boundary = (
        make_timestamp(time_of_day, day=11)
        for time_of_day in ("05:59", "06:00", "12:00")
    )
    rows = [
        *make_poll_responses(1, "a", before_boundary),
        *make_poll_responses(2, "a", at_boundary),
        *make_poll_responses(3, "a", after_boundary),
    ]
    rows += [
        make_poll_responses(4, "a", at_boundary)[0] | {"body": '{"items": []}'},
        make_poll_responses(5, "a", before_boundary)[0],
    ]
    rows += [
        *make_poll_responses(6, "a", at_boundary, likes="many"),
        make_poll_responses(7, "a", before_boundary)[1],
    ]
    rows += [make_poll_responses(8, "a", before_boundary)[0] | {"endpoint": "search"}]
    input_dir = append_rows(tmp_path, "api_responses", rows)
    expected = [
        (1, 1, "published"),
        (2, 2, "published"),
        (3, 2, "published"),
        (4, 1, "failed"),
        (5, None, "waiting"),
        (6, 2, "failed"),
        (7, None, "waiting"),
    ]
    assert (
        collect_sorted_rows(replay.collect_new_responses(spark, input_dir, tmp_path))
        == expected
    )

    append_rows(
        input_dir, "api_responses", make_poll_responses(7, "a", before_boundary)[:1]
    )
    rerun_df = replay.collect_new_responses(spark, input_dir, tmp_path)
    assert collect_sorted_rows(rerun_df) == [*expected[:-1], (7, 3, "published")]
    assert len(read_published_videos(spark, tmp_path / "collector_replay")) == 8


def test_published_snapshots_land_unchanged_without_offset_gaps(
    spark, rough_dir, tmp_path
):
    for _ in range(2):
        messages.publish_snapshots(spark, rough_dir, tmp_path)
    assert set(
        collect_sorted_rows(
            messages.topic_inventory(spark, tmp_path), "missing_offsets"
        )
    ) == {(0,)}
    ids = collect_sorted_rows(
        landing.land_snapshot_stream(spark, tmp_path, tmp_path), "snapshot_id"
    )
    assert len(set(ids)) == len(ids)
    source_df, landed_df = (
        read_dataset(spark, data_dir, "snapshots").drop("snapshot_id", "received_at")
        for data_dir in (rough_dir, tmp_path)
    )
    assert_same_rows(landed_df, source_df.union(source_df))


def test_batch_replay_preserves_snapshot_ids_and_undecodable_records(spark, tmp_path):
    def land_snapshot(video_id: str) -> list[tuple]:
        snapshot = make_snapshot(video_id, make_timestamp("10:00"))
        rows = [
            make_log_record(PROCESSING_TOPIC, snapshot),
            make_log_record(PROCESSING_TOPIC, snapshot, payload=b"{"),
        ]
        input_dir = append_rows(tmp_path / "feed", "topic_records", rows)
        landed_df = landing.land_snapshot_stream(spark, input_dir, tmp_path)
        return collect_sorted_rows(landed_df, "video_id", "snapshot_id")

    (original_row,) = land_snapshot("a")
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in (tmp_path / "progress" / "snapshots" / "commits").iterdir():
        commit_file.unlink()
    replayed_row, new_row = land_snapshot("b")
    assert replayed_row == original_row and new_row[1] != original_row[1]
    assert (
        collect_sorted_rows(
            read_result(spark, tmp_path, "undecodable_records"), "payload"
        )
        == [(b"{",)] * 2
    )


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_landed_snapshots_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    landed_df = landing.land_snapshot_stream(spark, data_dir)
    assert_same_rows(
        landed_df.drop("snapshot_id"), run_sql(LANDED_WITHOUT_IDS, data_dir)
    )
