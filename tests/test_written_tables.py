"""Tests for the tables that batch jobs write and their behavior on reruns."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_snapshot
from tests.support import (
    append_rows,
    assert_same_rows,
    make_timestamp,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    measure_peak_execution_memory,
)
from viewtide import schemas
from viewtide.jobs import JOBS
from viewtide.plans import (
    collection,
    dashboard,
    documents,
    history,
    indexes,
    messages,
    search,
)
from viewtide.sources.datasets import read_dataset, read_result
from viewtide.sources.topics import (
    SNAPSHOT_TOPICS,
    KafkaTopics,
    build_exclusion_pattern,
    from_kafka,
    open_topics,
)
from viewtide.streaming import collector

FIELDS = (*schemas.VIDEO_DETAILS.names, "polled_at")


def published(spark, data_dir, topic: str):
    records = open_topics(spark, data_dir).read([topic])
    return messages.decode_snapshots(
        records, tuple(schemas.VIDEO_DETAILS.names)
    ).select(*FIELDS)


def test_publish_preserves_all_fields_in_both_topics(spark, rough_dir, tmp_path):
    messages.publish_snapshots(spark, rough_dir, tmp_path)
    snapshots = read_dataset(spark, rough_dir, "snapshots").select(*FIELDS)
    for topic in SNAPSHOT_TOPICS:
        assert (tmp_path / "topic_records.parquet" / f"topic={topic}").is_dir()
        assert_same_rows(published(spark, tmp_path, topic), snapshots)


def test_published_records_have_null_keys_and_unique_offsets(
    spark, rough_dir, tmp_path
):
    for _ in range(2):
        messages.publish_snapshots(spark, rough_dir, tmp_path)
    records = open_topics(spark, tmp_path).read().filter("record_key IS NULL")
    offsets = set(collect_sorted_rows(records, "topic", "shard_no", "record_offset"))
    assert len(offsets) == 4 * read_dataset(spark, rough_dir, "snapshots").count()


def test_publish_compresses_payloads_without_sorting(spark, tmp_path):
    payloads = spark.range(0, 2_000, 1, 2).select(
        F.expr("uuid()").cast("binary").alias("payload")
    )
    topics = open_topics(spark, tmp_path)
    names = (*SNAPSHOT_TOPICS, "odd/é=50%*")
    assert (
        measure_peak_execution_memory(spark, lambda: topics.publish(payloads, names))
        == 0
    )

    fields = ("shard_no", "record_offset", "appended_at", "payload")
    first, *others = (
        collect_sorted_rows(topics.read([name]), *fields) for name in names
    )
    assert len(first) == 2_000 and others == [first, first]
    files = (tmp_path / "topic_records.parquet").glob("*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(4).compression for file in files
    } == {"ZSTD"}


def test_publish_scans_input_once_for_all_topics(spark, tmp_path):
    payloads = spark.range(0, 2_000, 1, 2).select(
        F.expr("uuid()").cast("binary").alias("payload")
    )
    topics = open_topics(spark, tmp_path)
    assert (
        count_scanned_rows(spark, lambda: topics.publish(payloads, ("a", "b", "c")))
        == 2_000
    )
    assert topics.read().count() == 6_000


@pytest.mark.parametrize("payloads", [[], [None, b"", b"twice", b"twice"]])
def test_publish_writes_file_with_exact_payloads_per_topic(spark, tmp_path, payloads):
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload binary")
    topics = open_topics(spark, tmp_path)
    topics.publish(df.coalesce(1), SNAPSHOT_TOPICS)
    for topic in SNAPSHOT_TOPICS:
        assert any(
            (tmp_path / "topic_records.parquet").glob(f"topic={topic}/*.parquet")
        )
        assert collect_sorted_rows(
            topics.read([topic]), "record_offset", "payload"
        ) == [*enumerate(payloads)]


@pytest.mark.parametrize(
    "chosen", [{}, {"spark.sql.maxConcurrentOutputFileWriters": 1}]
)
def test_publish_restores_session_config_even_on_failure(spark, tmp_path, chosen):
    def publish(payload_expr: str) -> None:
        df = spark.range(1).select(F.expr(payload_expr).cast("binary").alias("payload"))
        open_topics(spark, tmp_path).publish(df, SNAPSHOT_TOPICS)

    with settings(spark, chosen):
        original_conf = spark.conf.getAll
        with pytest.raises(Exception, match="out of disk"):
            publish("raise_error('out of disk')")
        publish("uuid()")
        assert spark.conf.getAll == original_conf


def test_collector_publishes_complete_snapshots_once_and_records_failures(
    spark, rough_dir, tmp_path
):
    collected_count = collector.collect_snapshots(spark, rough_dir, tmp_path).count()
    assert (
        collector.collect_snapshots(spark, rough_dir, tmp_path).count()
        == collected_count
    )
    for topic in SNAPSHOT_TOPICS:
        assert published(spark, tmp_path, topic).dropna().count() == collected_count
    recorded_failures = collector.read_recorded_polls(spark, tmp_path).filter(
        "outcome <> 'collected'"
    )
    responses = read_dataset(spark, rough_dir, "api_responses").filter(
        "endpoint <> 'search'"
    )
    failed_polls = collection.failed_polls(spark, rough_dir).join(
        responses, "poll_id", "left_semi"
    )
    expected = collect_sorted_rows(failed_polls, "poll_id", "reason")
    assert collect_sorted_rows(recorded_failures, "poll_id", "outcome") == expected
    assert len({reason for _, reason in expected}) == 6


def test_kafka_options_and_columns(spark):
    topics = KafkaTopics(spark, "broker.example:9092")
    assert topics.options().items() >= {
        ("subscribePattern", ".*"),
        ("startingOffsets", "earliest"),
    }
    options = topics.options(["a", "b"], since=make_timestamp("00:00"), paced=True)
    assert options.items() >= {
        ("subscribe", "a,b"),
        ("startingTimestamp", "1741564800000"),
    }
    assert "maxOffsetsPerTrigger" in options and "kafka.group.id" not in options
    names = ["a.b", "aXb", "a.b2", "c"]
    assert [
        name
        for name in names
        if re.fullmatch(build_exclusion_pattern(["a.b", "c"]), name)
    ] == names[1:3]

    kafka_schema = """key binary, value binary, topic string, partition int, offset long,
        timestamp timestamp"""
    records = from_kafka(
        spark.createDataFrame(
            [(None, b"{}", "a", 2, 7, make_timestamp("10:00"))], kafka_schema
        )
    )
    assert records.schema == schemas.TOPIC_RECORDS
    assert collect_sorted_rows(records) == [
        ("a", 2, 7, make_timestamp("10:00"), None, b"{}")
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        ("upsert_videos", "videos"),
        ("upsert_channels", "channels"),
        ("upsert_video_windows", "video_analytics"),
        ("upsert_channel_windows", "channel_analytics"),
        ("load_video_stats", "video_stats"),
        ("load_channel_stats", "channel_stats"),
    ],
)
def test_job_is_idempotent(spark, rough_dir, tmp_path, job, table):
    JOBS[job](spark, rough_dir, tmp_path)
    first = read_dataset(spark, tmp_path, table)
    JOBS[job](spark, rough_dir, tmp_path)
    second = read_dataset(spark, tmp_path, table)
    assert second.schema == read_dataset(spark, rough_dir, table).schema
    assert_same_rows(second.drop("written_at"), first.drop("written_at"))


def test_video_upsert_stores_all_fields_of_last_received_snapshot(spark, tmp_path):
    last_received = make_snapshot(
        "a",
        make_timestamp("09:00"),
        received_at=make_timestamp("12:00"),
        title=None,
        tags=["x"],
    )
    data_dir = append_rows(
        tmp_path / "in",
        "snapshots",
        [last_received, make_snapshot("a", make_timestamp("11:00"))],
    )
    JOBS["upsert_videos"](spark, data_dir, tmp_path)
    expected = (
        read_dataset(spark, data_dir, "snapshots")
        .filter("title IS NULL")
        .select(*FIELDS)
    )
    assert collect_sorted_rows(
        read_dataset(spark, tmp_path, "videos")
    ) == collect_sorted_rows(expected)


def test_hourly_metrics_match_hand_computed_values(spark, tmp_path):
    snapshots = [
        make_snapshot("a", make_timestamp("12:00"), 200, 30, 10),
        make_snapshot("a", make_timestamp("12:59:59.999999"), 100, 10, 0),
        make_snapshot("a", make_timestamp("13:00"), 3_000_000_000, None, 0),
    ]
    indexes.upsert_video_windows(
        spark, append_rows(tmp_path / "in", "snapshots", snapshots), tmp_path
    )
    index = read_dataset(spark, tmp_path, "video_analytics").filter(
        "written_at IS NOT NULL"
    )
    first_window, second_window = collect_sorted_rows(
        index, "doc_id", *schemas.VIDEO_METRICS.names
    )
    rates = (100.0, 20.0, 10.0)
    assert first_window == (
        "a_2025-03-10T12:00:00Z",
        *rates,
        200,
        30,
        10,
        pytest.approx(0.15),
        *rates,
    )
    rates = (0.0, None, 0.0)
    assert second_window == (
        "a_2025-03-10T13:00:00Z",
        *rates,
        3_000_000_000,
        None,
        0,
        None,
        *rates,
    )


def test_window_upsert_keeps_last_received_group_and_records_superseded_groups(
    spark, tmp_path
):
    snapshots = [
        make_snapshot("a", make_timestamp("12:30"), title="Polled last"),
        make_snapshot(
            "a",
            make_timestamp("12:10"),
            title=None,
            received_at=make_timestamp("13:00"),
        ),
        make_snapshot(
            "a",
            make_timestamp("12:00"),
            title="Arrived last",
            received_at=make_timestamp("13:00"),
        ),
    ]
    append_rows(tmp_path, "snapshots", snapshots)
    superseded_titles = [(None,), ("Polled last",)]
    for outcome in ("inserted", "replaced"):
        result = indexes.upsert_video_windows(spark, tmp_path, tmp_path)
        assert collect_sorted_rows(result, "outcome", "title") == [
            (outcome, "Arrived last"),
            *(("superseded", *title) for title in superseded_titles),
        ]
    assert collect_sorted_rows(
        read_dataset(spark, tmp_path, "video_analytics"), "title"
    ) == [("Arrived last",)]
    assert (
        collect_sorted_rows(
            read_result(spark, tmp_path, "superseded_video_analytics"), "title"
        )
        == superseded_titles
    )


@pytest.mark.parametrize("name", ["video_stats", "channel_stats"])
def test_reload_into_same_directory_validates_all_input_documents(
    spark, tmp_path, name
):
    required_fields = dict.fromkeys(
        [*schemas.VIDEO_LABELS.names, *schemas.WINDOW_TIMES, "polled_at"], "text"
    )
    for batch in (
        [{"doc_no": 1, **required_fields}, {"doc_no": 2}],
        [{"doc_no": 3, **required_fields}],
    ):
        result = JOBS[f"load_{name}"](
            spark, append_rows(tmp_path, name, batch), tmp_path
        )
    assert collect_sorted_rows(result, "doc_no", "accepted") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_repair_uses_write_time_and_never_overwrites_newer_entry(spark, tmp_path):
    def make_document(doc_no: int, video_id: str, views: int, write_time: str) -> dict:
        defaults = dict.fromkeys(schemas.VIDEO_WINDOWS.names, "1")
        defaults |= dict.fromkeys(documents.DOCUMENT_TIMES, "2025-03-10T10:00:00")
        overrides = {"doc_no": doc_no, "video_id": video_id, "total_views": str(views)}
        return defaults | overrides | {"written_at": f"2025-03-10T{write_time}:00"}

    source_rows = [(1, "a", 70, "10:50"), (2, "a", 20, "10:10"), (3, "b", 20, "10:10")]
    append_rows(tmp_path, "video_windows", [make_document(*row) for row in source_rows])
    entry = {"total_views": 50, "written_at": make_timestamp("10:30")}
    existing_entries = [
        {"doc_id": f"{video_id}_2025-03-10T10:00:00Z", **entry} for video_id in "ab"
    ]
    indexes.repair_video_index(
        spark, append_rows(tmp_path, "video_analytics", existing_entries), tmp_path
    )
    index = read_dataset(spark, tmp_path, "video_analytics")
    assert [
        views for _, views in collect_sorted_rows(index, "doc_id", "total_views")
    ] == [70, 50]


def test_history_append_is_partitioned_by_date_and_idempotent_on_retry(
    spark, rough_dir, tmp_path
):
    first = history.append_video_history(spark, rough_dir, tmp_path, label="monday")
    retried = history.append_video_history(spark, rough_dir, tmp_path, label="monday")
    second = history.append_video_history(spark, rough_dir, tmp_path, label="tuesday")
    assert (
        set(first.inputFiles()) == set(retried.inputFiles()) < set(second.inputFiles())
    )
    assert all(
        Path(file).parent.name.startswith("poll_date=") for file in second.inputFiles()
    )


def test_compaction_accounts_for_every_row(spark, rough_dir, tmp_path):
    compacted = history.compact_video_history(spark, rough_dir, tmp_path)
    total_copies = compacted.agg(F.sum("copies")).first()[0]
    unidentified_count = read_result(spark, tmp_path, "unidentified_readings").count()
    assert (
        0
        < unidentified_count
        == read_dataset(spark, rough_dir, "video_history").count() - total_copies
    )


def test_load_routes_documents_unchanged_to_accepted_or_rejected_table(
    spark, rough_dir, tmp_path
):
    documents.load_channel_stats(spark, rough_dir, tmp_path)
    rejected = read_result(spark, tmp_path, "refused_channel_stats").filter(
        "violations <> ''"
    )
    stored = read_dataset(spark, tmp_path, "channel_stats").union(
        rejected.drop("violations")
    )
    assert_same_rows(stored, read_dataset(spark, rough_dir, "channel_stats"))


def test_dashboard_runs_on_documents_built_from_snapshots(spark, tmp_path):
    snapshots = [
        make_snapshot("a", make_timestamp("10:00"), 100, 10),
        make_snapshot("b", make_timestamp("10:30"), 100, 31),
    ]
    documents.load_snapshot_documents(
        spark, append_rows(tmp_path, "snapshots", snapshots), tmp_path
    )
    overview = dashboard.refresh_channel_dashboard(
        spark, tmp_path, now=make_timestamp("11:00")
    )
    assert collect_sorted_rows(overview) == [
        (1, 2, pytest.approx(0.205), 20, "Channel", "channel", 2)
    ]


def test_sync_preserves_existing_entries_and_is_idempotent(spark, rough_dir, tmp_path):
    first = indexes.sync_search_indexes(spark, rough_dir, tmp_path)
    second = indexes.sync_search_indexes(spark, rough_dir, tmp_path)
    assert all(min(counts) > 0 for _, *counts in collect_sorted_rows(first))
    assert collect_sorted_rows(second, "inserted") == [(0,), (0,)]
    index_sizes = collect_sorted_rows(first, "index_name", "index_after")
    assert collect_sorted_rows(second, "index_name", "index_before") == index_sizes
    for feed in indexes.INDEX_FEEDS:
        before, after = (
            read_dataset(spark, path, feed.index) for path in (rough_dir, tmp_path)
        )
        assert_same_rows(after.join(before, "doc_id", "left_semi"), before)


def test_sync_creates_index_and_inserts_latest_valid_version(spark, tmp_path):
    def make_document(doc_no: int, views: str, written_at: str) -> dict:
        timestamps = dict.fromkeys(documents.DOCUMENT_TIMES, "2025-03-10T10:00:00.9")
        defaults = dict.fromkeys(schemas.VIDEO_WINDOWS.names, "1") | timestamps
        return defaults | {
            "doc_no": doc_no,
            "total_views": views,
            "written_at": written_at,
        }

    valid_timestamp = "2025-03-10T11:00:00.5"
    source_docs = [
        make_document(1, "5", valid_timestamp),
        make_document(2, " 6", valid_timestamp),
        make_document(3, "7", "soon"),
    ]
    append_rows(tmp_path, "video_windows", source_docs)
    indexes.sync_search_indexes(
        spark, append_rows(tmp_path, "channel_stats", []), tmp_path
    )
    index = read_dataset(spark, tmp_path, "video_analytics")
    assert collect_sorted_rows(
        index, "doc_id", "total_views", "publish_date", "written_at"
    ) == [
        ("1_2025-03-10T10:00:00Z", 6, "2025-03-10T10:00:00Z", make_timestamp("11:00"))
    ]
    assert read_dataset(spark, tmp_path, "channel_analytics").isEmpty()


@pytest.mark.parametrize(
    "job", [indexes.backfill_video_index, indexes.repair_video_index]
)
def test_index_job_writes_complete_entries_and_rerun_is_noop(
    spark, rough_dir, tmp_path, job
):
    written = job(spark, rough_dir, tmp_path)
    stored = read_dataset(spark, tmp_path, "video_analytics").join(
        written, "doc_id", "left_semi"
    )
    assert_same_rows(stored.dropna().select(written.columns), written)
    assert job(spark, rough_dir, tmp_path).isEmpty()


def test_dashboard_writes_every_panel(spark, rough_dir, tmp_path):
    options = {"now": make_timestamp("00:00", day=7), "hours": 48}
    overview = dashboard.refresh_channel_dashboard(
        spark, rough_dir, tmp_path, title="", **options
    )
    overview_row = overview.first()
    assert overview_row.selected_title == "" and overview_row.detail_rows > 0
    channel_id = overview_row.selected_channel_id
    expected = {
        "overview": overview,
        "engagement_series": dashboard.engagement_series(spark, rough_dir, **options),
        "top_channels": dashboard.top_channels(spark, rough_dir, **options),
        "channel_options": dashboard.channel_options(spark, rough_dir, **options),
        "channel_readings": dashboard.video_stats_range(
            spark, rough_dir, channel_id, **options
        ),
    }
    for panel, expected_df in expected.items():
        assert_same_rows(read_result(spark, tmp_path / "dashboard", panel), expected_df)

    dashboard.refresh_channel_dashboard(spark, rough_dir, tmp_path, now="2020-01-01")
    assert all(
        read_result(spark, tmp_path / "dashboard", panel).isEmpty()
        for panel in expected
    )


@pytest.mark.parametrize("hours", [0, 73])
def test_dashboard_rejects_out_of_range_hours(spark, rough_dir, hours):
    with pytest.raises(ValueError, match="1 to 72"):
        dashboard.refresh_channel_dashboard(spark, rough_dir, hours=hours)


def test_discovery_respects_phrases_limit_and_always_polled_videos(spark, tmp_path):
    published_at = {"old": "09T11:59:59", "edge": "09T12:00:00", "new": "10T12:00:00Z"}
    snapshots = [
        make_snapshot(
            video_id,
            make_timestamp("12:00"),
            title="Café tour",
            published_at=f"2025-03-{time}",
        )
        for video_id, time in (published_at | {"tied": "09T12:00:00"}).items()
    ]
    options = {
        "phrases": ["CAFE"],
        "always": ["watched"],
        "now": make_timestamp("12:00"),
        "limit": 2,
    }
    search.discover_videos(
        spark, append_rows(tmp_path, "snapshots", snapshots), tmp_path, **options
    )
    videos_to_poll = collect_sorted_rows(
        read_result(spark, tmp_path, "videos_to_poll"), "rank_no", "video_id"
    )
    assert videos_to_poll == [(None, "watched"), (1, "new"), (2, "edge")]
