"""Tests for streaming jobs under restarts, failures and late data."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pytest

from tests.builders import make_log_record, make_snapshot
from tests.support import (
    append_rows,
    make_timestamp,
    collect_sorted_rows,
    count_scanned_rows,
)
from viewtide.session import run_together
from viewtide.sources.datasets import read_result, working_copy
from viewtide.sources.topics import PROCESSING_TOPIC, RAW_TOPIC, open_topics
from viewtide.streaming import analytics, pairing, replay, store, tracking


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Append rows to a dataset, then run a job from its checkpoint over all available input."""

    def append_and_run(job, dataset: str, rows: list[dict], **options):
        return job(spark, append_rows(tmp_path / "in", dataset, rows), out, **options)

    return append_and_run


def make_processing_records(*snapshots: dict, **fields) -> list[dict]:
    return [
        make_log_record(PROCESSING_TOPIC, snapshot, **fields) for snapshot in snapshots
    ]


def count_state_rows(spark, checkpoint_dir, **options) -> int:
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(str(checkpoint_dir))
        .count()
    )


def test_record_invalid_for_one_table_is_written_to_other_tables(deliver):
    records = [
        make_log_record(
            RAW_TOPIC,
            make_snapshot("no_tags", make_timestamp("10:00")),
            without=("tags",),
        ),
        make_log_record(
            RAW_TOPIC,
            make_snapshot("no_counters", make_timestamp("10:00")),
            without=("statistics",),
        ),
        make_log_record(
            RAW_TOPIC,
            make_snapshot(
                "no_channel", make_timestamp("10:00"), channel_info={"id": "other"}
            ),
        ),
        make_log_record(
            RAW_TOPIC,
            make_snapshot("odd_type", make_timestamp("10:00"), duration_seconds="long"),
        ),
        make_log_record(
            RAW_TOPIC, make_snapshot("lost", make_timestamp("10:00")), payload=None
        ),
    ]
    report_df = deliver(store.store_snapshot_stream, "topic_records", records)
    assert collect_sorted_rows(report_df) == [
        ("channels", 0, 3, 2, 1),
        ("video_history", 0, 3, 2, 3),
        ("videos", 0, 2, 3, 2),
    ]


def test_store_retries_failed_batch_without_duplicates(
    spark, deliver, out, monkeypatch
):
    def make_raw_records(*view_counts: int) -> list[dict]:
        return [
            make_log_record(
                RAW_TOPIC, make_snapshot("a", make_timestamp("10:00"), count)
            )
            for count in view_counts
        ]

    deliver(store.store_snapshot_stream, "topic_records", make_raw_records(1))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(store, "current_videos", lambda df: 1 / 0)
        deliver(store.store_snapshot_stream, "topic_records", make_raw_records(3, 2))
    assert read_result(spark, out, "video_history").count() == 3
    assert collect_sorted_rows(
        read_result(spark, out, "videos").select("statistics.view_count")
    ) == [(1,)]

    report_df = deliver(store.store_snapshot_stream, "topic_records", [])
    assert ("video_history", 0, 3, 0, 3) in collect_sorted_rows(report_df)
    assert collect_sorted_rows(
        read_result(spark, out, "videos").select("statistics.view_count")
    ) == [(2,)]


def test_store_scans_each_batch_once(spark, tmp_path, out):
    # Write one file per core to avoid a shuffle, which would hide a second scan of the log.
    num_files = spark.sparkContext.defaultParallelism
    rows_per_file = 200
    for _ in range(num_files):
        records = (
            make_log_record(RAW_TOPIC, make_snapshot("a", make_timestamp("10:00")))
            for _ in range(rows_per_file)
        )
        input_dir = append_rows(tmp_path / "in", "topic_records", records)
    rows_scanned = count_scanned_rows(
        spark,
        lambda: store.run_store_stream(open_topics(spark, input_dir), input_dir, out),
    )
    assert 1 <= rows_scanned / (num_files * rows_per_file) < 1.1


def test_decoded_batch_is_cached_before_writes_start(spark, deliver, monkeypatch):
    def spy_run_together(session, *steps):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        new_rdd_infos = [info for info in rdd_infos if info.id() > baseline_rdd_id]
        fully_cached.append(
            [
                info.numCachedPartitions() == info.numPartitions()
                for info in new_rdd_infos
            ]
        )
        return run_together(session, *steps)

    fully_cached = []
    baseline_rdd_id = spark.sparkContext.emptyRDD().id()
    monkeypatch.setattr(store, "run_together", spy_run_together)
    records = [make_log_record(RAW_TOPIC, make_snapshot("a", make_timestamp("10:00")))]
    deliver(store.store_snapshot_stream, "topic_records", records)
    assert fully_cached[-1] == [True]


def test_store_counts_malformed_records_and_skips_empty_batch(deliver, out):
    snapshot = make_snapshot("a", make_timestamp("10:00"))
    job = store.store_snapshot_stream
    malformed_record = make_log_record(RAW_TOPIC, snapshot, payload=None)
    deliver(job, "topic_records", [malformed_record])
    commits_before = sorted(out.glob("*/commit=*"))
    report_df = deliver(job, "topic_records", make_processing_records(snapshot))
    assert sorted(out.glob("*/commit=*")) == commits_before
    assert (
        collect_sorted_rows(report_df, "accepted", "skipped", "rows_after")
        == [(0, 1, 0)] * 3
    )


def test_store_copies_and_counts_tables_in_one_scan(spark, tmp_path, out):
    input_dir = append_rows(tmp_path / "in", "topic_records", [])
    append_rows(
        input_dir,
        "video_history",
        [{"video_id": "a", "polled_at": make_timestamp("10:00")}] * 1_000,
    )
    rows_scanned = count_scanned_rows(
        spark,
        lambda: store.run_store_stream(open_topics(spark, input_dir), input_dir, out),
    )
    assert 1_000 <= rows_scanned < 1_100
    assert ("video_history", 1_000, 0, 0, 1_000) in collect_sorted_rows(
        store.build_store_report(spark, out)
    )


def test_store_report_scans_each_table_once(spark, deliver, out):
    malformed_record = make_log_record(
        RAW_TOPIC, make_snapshot("a", make_timestamp("10:00")), payload=None
    )
    report_df = deliver(
        store.store_snapshot_stream, "topic_records", [malformed_record]
    )
    # Only two rows are stored: the initial row counts and one ledger entry.
    assert count_scanned_rows(spark, report_df.collect) == 2


@pytest.mark.parametrize("copied_earlier", [(), ("videos", "video_history")])
def test_initial_row_counts_include_nulls_and_duplicates(
    spark, tmp_path, out, copied_earlier
):
    input_dir = append_rows(tmp_path / "in", "channels", [])
    append_rows(
        input_dir,
        "videos",
        [{"video_id": video_id} for video_id in (None, "a", "a", "b", "b")],
    )
    append_rows(input_dir, "video_history", [{}, {}])
    for name in copied_earlier:
        working_copy(spark, input_dir, out, name)
    append_rows(
        input_dir,
        "topic_records",
        [make_log_record(RAW_TOPIC, make_snapshot("a", make_timestamp("10:00")))],
    )
    assert collect_sorted_rows(store.store_snapshot_stream(spark, input_dir, out)) == [
        ("channels", 0, 1, 0, 1),
        ("video_history", 2, 1, 0, 3),
        ("videos", 5, 1, 0, 4),
    ]


def test_restart_keeps_duplicates_and_skips_null_ids(deliver):
    earlier, later = (
        make_log_record(
            RAW_TOPIC, make_snapshot("a", make_timestamp(f"{hour}:00"), hour)
        )
        for hour in (10, 13)
    )
    records = [
        earlier,
        earlier,
        later,
        later,
        make_log_record(RAW_TOPIC, make_snapshot(None, make_timestamp("13:00"))),
    ]
    stop_times = [make_timestamp("11:00"), make_timestamp("12:00")]
    replayed_df = deliver(
        replay.store_stream_restart, "topic_records", records, stops=stop_times
    )
    assert collect_sorted_rows(
        replayed_df, "video_id", "history_rows", "view_count"
    ) == [("a", 4, 13)]


def test_hourly_windows_allow_one_hour_of_lateness_then_evict_state(
    spark, deliver, out
):
    job = analytics.stream_video_analytics
    backlog = [
        make_snapshot("a", make_timestamp(time_str), 100)
        for time_str in ("13:30", "11:10", "12:10")
    ]
    deliver(job, "topic_records", make_processing_records(*backlog))
    assert count_state_rows(spark, out / "progress" / "video_hours") == 2

    late_snapshots = [
        make_snapshot("a", make_timestamp("11:59"), 900),
        make_snapshot("a", make_timestamp("12:00"), 150),
    ]
    result_df = deliver(job, "topic_records", make_processing_records(*late_snapshots))
    assert collect_sorted_rows(
        result_df, "doc_id", "total_views", "views_per_hour"
    ) == [
        ("a_2025-03-10T11:00:00Z", 100, 0.0),
        ("a_2025-03-10T12:00:00Z", 150, 50.0),
        ("a_2025-03-10T13:00:00Z", 100, 0.0),
    ]
    write_times = dict(
        collect_sorted_rows(
            read_result(spark, out, "video_hours"), "window_start", "written_at"
        )
    )
    assert (
        write_times[make_timestamp("11:00")]
        == write_times[make_timestamp("13:00")]
        < write_times[make_timestamp("12:00")]
    )


def test_future_dated_poll_does_not_close_windows(deliver):
    job = analytics.stream_video_analytics
    future_snapshots = [
        make_snapshot(
            "ahead",
            make_timestamp("10:00", day=30),
            n,
            received_at=make_timestamp(f"0{n}:00"),
        )
        for n in (1, 9)
    ]
    deliver(
        job,
        "topic_records",
        make_processing_records(
            make_snapshot("a", make_timestamp("10:00"), 100), *future_snapshots
        ),
    )
    result_df = deliver(
        job,
        "topic_records",
        make_processing_records(make_snapshot("a", make_timestamp("10:30"), 150)),
    )
    assert collect_sorted_rows(result_df, "video_id", "views_per_hour") == [
        ("a", 50.0),
        ("ahead", 8.0),
    ]


def test_backlog_keeps_pre_epoch_timestamps(deliver):
    snapshots = [
        make_snapshot("a", make_timestamp("10:00").replace(year=year))
        for year in (1, 1969, 2025)
    ]
    records = make_processing_records(*snapshots, appended_at=make_timestamp("10:00"))
    result_df = deliver(analytics.stream_video_analytics, "topic_records", records)
    assert [doc_id[:6] for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == [
        "a_0001",
        "a_1969",
        "a_2025",
    ]


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, deliver, out):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    records = make_processing_records(make_snapshot("a", make_timestamp("10:00")))
    deliver(analytics.stream_channel_analytics, "topic_records", records)
    offset_metadata = (
        (out / "progress" / "channel_hours" / "offsets" / "0")
        .read_text()
        .splitlines()[1]
    )
    assert json.loads(offset_metadata)["conf"][conf_key].endswith(
        "RocksDBStateStoreProvider"
    )
    assert spark.conf.get(conf_key, None) is None


def test_empty_batch_writes_nothing(deliver, out):
    job = analytics.stream_channel_analytics
    deliver(
        job,
        "topic_records",
        make_processing_records(make_snapshot("a", make_timestamp("10:00"))),
    )
    commits_before = sorted((out / "channel_hours").iterdir())
    deliver(
        job,
        "topic_records",
        [make_log_record(RAW_TOPIC, make_snapshot("a", make_timestamp("10:05")))],
    )
    assert sorted((out / "channel_hours").iterdir()) == commits_before


def test_start_at_timestamp_skips_earlier_records(deliver):
    records = make_processing_records(
        make_snapshot("before", make_timestamp("09:59")),
        make_snapshot("from", make_timestamp("10:00")),
    )
    result_df = deliver(
        analytics.stream_video_analytics,
        "topic_records",
        records,
        start=make_timestamp("10:00"),
    )
    assert collect_sorted_rows(result_df, "video_id") == [("from",)]


def test_start_at_latest_reads_records_appended_while_stopped(deliver):
    job = analytics.stream_video_analytics
    old_records = make_processing_records(make_snapshot("old", make_timestamp("10:00")))
    assert (
        collect_sorted_rows(deliver(job, "topic_records", old_records, start="latest"))
        == []
    )
    new_records = make_processing_records(
        make_snapshot("new", make_timestamp("10:00")),
        appended_at=datetime.now(timezone.utc),
    )
    assert collect_sorted_rows(
        deliver(job, "topic_records", new_records, start="latest"), "video_id"
    ) == [("new",)]


def test_running_streams_pick_up_new_files(spark, tmp_path, out):
    def wait_for_hourly_rows(min_rows: int) -> None:
        deadline = time.monotonic() + 120
        while (
            min(
                read_result(spark, out, name).count()
                for name in analytics.HOURLY_TABLES
            )
            < min_rows
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    input_dir = append_rows(
        tmp_path / "in",
        "topic_records",
        make_processing_records(make_snapshot("a", make_timestamp("10:00"))),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            analytics.stream_hourly_analytics, spark, input_dir, out, every="1 second"
        )
        try:
            wait_for_hourly_rows(1)
            append_rows(
                input_dir,
                "topic_records",
                make_processing_records(make_snapshot("a", make_timestamp("11:00"))),
            )
            wait_for_hourly_rows(2)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "entries") == [(2,), (2,)]


def test_window_closes_exactly_when_watermark_reaches_window_end(spark, tmp_path):
    snapshots = [
        make_snapshot("newest", make_timestamp("12:00")),
        make_snapshot(
            "closed",
            make_timestamp("10:59:59.999999"),
            received_at=make_timestamp("13:00"),
        ),
        make_snapshot(
            "open", make_timestamp("11:00"), received_at=make_timestamp("13:00")
        ),
        make_snapshot(
            "same_delivery",
            make_timestamp("20:00"),
            received_at=make_timestamp("13:00"),
        ),
    ]
    input_dir = append_rows(tmp_path, "snapshots", snapshots)
    result_df = replay.stream_late_snapshots(
        spark, input_dir, stops=[make_timestamp("12:30")]
    )
    assert collect_sorted_rows(result_df, "video_id") == [
        ("newest",),
        ("open",),
        ("same_delivery",),
    ]


def test_replay_does_not_modify_live_tables(spark, deliver, out):
    records = [make_log_record(RAW_TOPIC, make_snapshot("a", make_timestamp("10:00")))]
    deliver(store.store_snapshot_stream, "topic_records", records)
    replayed_df = deliver(replay.store_stream_restart, "topic_records", [])
    assert collect_sorted_rows(replayed_df, "history_rows") == [(1,)]
    assert read_result(spark, out, "video_history").count() == 1


def test_excluded_topics_are_configurable(deliver):
    topics = ("a", "b", "__consumer_offsets")
    records = [
        make_log_record(topic, make_snapshot("a", make_timestamp("10:00")))
        for topic in topics
    ]
    result_df = deliver(
        store.read_topics_excluding, "topic_records", records, excluded=["a"]
    )
    assert collect_sorted_rows(result_df, "topic") == [("__consumer_offsets",), ("b",)]


def test_deduplicates_across_restarts_regardless_of_age(deliver):
    job = tracking.stream_drop_redeliveries
    old_ts = make_timestamp("10:00", day=1)
    new_ts = make_timestamp("10:00", day=20)
    snapshots = [make_snapshot("a", old_ts, likes=None), make_snapshot("a", new_ts)]
    deliver(job, "snapshots", snapshots * 2)
    result_df = deliver(
        job, "snapshots", [*snapshots, make_snapshot("a", old_ts, likes=1)]
    )
    assert collect_sorted_rows(result_df, "polled_at", "like_count") == [
        (old_ts, None),
        (old_ts, 1),
        (new_ts, 10),
    ]


def test_reads_restored_file_with_old_modification_time(deliver, tmp_path):
    job = tracking.stream_drop_redeliveries
    deliver(job, "snapshots", [make_snapshot("a", make_timestamp("10:00"))])
    append_rows(
        tmp_path / "in",
        "snapshots",
        [make_snapshot("restored", make_timestamp("10:00"))],
    )
    for file in (tmp_path / "in" / "snapshots.parquet").iterdir():
        os.utime(file, (1e9, 1e9))
    assert collect_sorted_rows(deliver(job, "snapshots", []), "video_id") == [
        ("a",),
        ("restored",),
    ]


def test_older_snapshot_does_not_overwrite_latest_state(deliver):
    job = tracking.stream_newest_video_state
    deliver(
        job,
        "snapshots",
        [
            make_snapshot("a", make_timestamp("12:00"), 2),
            make_snapshot("b", make_timestamp("12:00"), 2),
        ],
    )
    second_batch = [
        make_snapshot("a", make_timestamp("11:00"), 1),
        make_snapshot("b", make_timestamp("12:00"), 3),
    ]
    result_df = deliver(job, "snapshots", second_batch)
    assert collect_sorted_rows(result_df, "video_id", "view_count") == [
        ("a", 2),
        ("b", 3),
    ]


def test_sliding_windows_resume_after_restart(deliver):
    job = tracking.stream_sliding_growth
    deliver(job, "snapshots", [make_snapshot("a", make_timestamp("01:10"), 100)])
    result_df = deliver(
        job, "snapshots", [make_snapshot("a", make_timestamp("23:59", day=9), 60)]
    )
    shared_windows = collect_sorted_rows(
        result_df.filter("data_points = 2"),
        "window_start",
        "window_end",
        "views_growth",
    )
    assert shared_windows == [
        (make_timestamp("23:00", day=9), make_timestamp("02:00"), 40)
    ]
    assert result_df.count() == 5


def test_late_row_merges_two_sessions(deliver):
    job = tracking.stream_tracking_sessions
    poll_times = ("10:00", "12:00", "13:00:00.000001")
    assert (
        deliver(
            job,
            "snapshots",
            [make_snapshot("a", make_timestamp(time_str)) for time_str in poll_times],
        ).count()
        == 3
    )
    result_df = deliver(
        job, "snapshots", [make_snapshot("a", make_timestamp("11:00"), 130)]
    )
    assert collect_sorted_rows(result_df) == [
        ("a", make_timestamp("10:00"), make_timestamp("12:00"), 3, 30),
        ("a", make_timestamp(poll_times[2]), make_timestamp(poll_times[2]), 1, 0),
    ]


def test_session_extends_across_midnight_in_both_directions(deliver):
    for time_str, day in (("23:30", 9), ("00:30", 10), ("22:30", 9), ("00:10", 10)):
        rows = [make_snapshot("a", make_timestamp(time_str, day))]
        result_df = deliver(tracking.stream_tracking_sessions, "snapshots", rows)
    assert collect_sorted_rows(result_df) == [
        ("a", make_timestamp("22:30", 9), make_timestamp("00:30", 10), 4, 0)
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (tracking.stream_drop_redeliveries, "distinct_readings"),
        (tracking.stream_sliding_growth, "sliding_growth"),
        (tracking.stream_tracking_sessions, "tracking_sessions"),
        (tracking.stream_view_milestones, "view_milestones"),
        (tracking.stream_newest_video_state, "newest_videos"),
    ],
)
def test_small_batch_does_not_scan_target_table(deliver, out, job, table):
    for day in (1, 2, 3):
        count_before = deliver(
            job,
            "snapshots",
            [make_snapshot(f"old{day}", make_timestamp("10:00", day), 1_000)],
        ).count()
    original_files = {
        file: file.read_bytes() for file in (out / table).rglob("*.parquet")
    }
    for file in original_files:
        file.write_bytes(b"unreadable for now")
    result_df = deliver(
        job, "snapshots", [make_snapshot("new", make_timestamp("10:00"), 1_000)]
    )
    assert original_files and len(result_df.inputFiles()) > 1
    for file, content in original_files.items():
        file.write_bytes(content)
    assert 3 * deliver(job, "snapshots", []).count() == 4 * count_before


def test_replaying_written_batch_is_idempotent(deliver, out):
    job = tracking.stream_tracking_sessions
    deliver(job, "snapshots", [make_snapshot("a", make_timestamp("10:00"))])
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in (out / "progress" / "tracking_sessions" / "commits").iterdir():
        commit_file.unlink()
    assert collect_sorted_rows(deliver(job, "snapshots", []), "data_points") == [(1,)]


def test_only_new_and_corrected_milestones_are_written(spark, deliver, out):
    job = tracking.stream_view_milestones
    deliver(job, "snapshots", [make_snapshot("a", make_timestamp("12:00"), 20_000)])
    second_batch = [
        make_snapshot("a", make_timestamp("09:00"), 1_000),
        make_snapshot("a", make_timestamp("15:00"), 100_000),
    ]
    assert collect_sorted_rows(deliver(job, "snapshots", second_batch)) == [
        ("a", 1_000, make_timestamp("09:00"), 1_000),
        ("a", 10_000, make_timestamp("12:00"), 20_000),
        ("a", 100_000, make_timestamp("15:00"), 100_000),
    ]
    last_commit_df = spark.read.parquet(str(max((out / "view_milestones").iterdir())))
    assert collect_sorted_rows(last_commit_df, "milestone") == [(1_000,), (100_000,)]


def make_response(poll_id: int, endpoint: str, time_str: str) -> dict:
    return {
        "poll_id": poll_id,
        "endpoint": endpoint,
        "resource_id": "id",
        "fetched_at": make_timestamp(time_str),
    }


def test_join_buffers_unmatched_response_across_restart_then_evicts_it(
    spark, deliver, out
):
    job = pairing.stream_channel_lookup
    pending_df = deliver(
        job, "api_responses", [make_response(n, "videos", "10:00") for n in (1, 2)]
    )
    assert collect_sorted_rows(pending_df, "poll_id", "wait_us") == [
        (1, None),
        (2, None),
    ]
    assert read_result(spark, out, "paired_answers").isEmpty()

    new_responses = [
        make_response(1, "channels", "10:01"),
        make_response(3, "videos", "15:00"),
    ]
    result_df = deliver(
        job, "api_responses", [*new_responses, make_response(4, "channels", "15:00")]
    )
    finalized_rows = [(1, 60_000_000), (2, None)]
    assert collect_sorted_rows(result_df, "poll_id", "wait_us") == [
        *finalized_rows,
        (3, None),
    ]
    assert (
        collect_sorted_rows(
            read_result(spark, out, "paired_answers"), "poll_id", "wait_us"
        )
        == finalized_rows
    )
    assert (
        count_state_rows(spark, out / "progress" / "paired_answers", joinSide="left")
        == 1
    )


def test_expired_and_late_responses_are_appended_once(spark, deliver, out):
    job = pairing.stream_channel_lookup
    deliver(job, "api_responses", [make_response(1, "videos", "10:00")])
    deliver(
        job,
        "api_responses",
        [make_response(2, "videos", "15:00"), make_response(2, "channels", "15:00")],
    )
    late_responses = [
        make_response(3, "videos", "01:00"),
        make_response(3, "channels", "01:00:01"),
    ]
    deliver(
        job, "api_responses", [*late_responses, make_response(4, "videos", "02:00")]
    )
    expected = [(1, None), (2, 0), (3, 1_000_000), (4, None)]
    for result_df in (
        deliver(job, "api_responses", []),
        read_result(spark, out, "paired_answers"),
    ):
        assert collect_sorted_rows(result_df, "poll_id", "wait_us") == expected
