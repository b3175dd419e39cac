"""Schemas, keys and partitioning of the tables that jobs maintain across runs."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import BinaryType, IntegerType, StructType

from viewtide import schemas
from viewtide.schemas import (
    LONG,
    DATE,
    DOUBLE,
    BOOLEAN,
    STRING,
    TIMESTAMP,
    uniform_struct,
    build_struct,
)
from viewtide.sources.tables import KeyedTable, Table

# Current-state rows store their arrival time and position, so batches can be applied in any order.
ARRIVAL = build_struct(arrived_at=TIMESTAMP, arrival_shard=LONG, arrival_no=LONG)

STORE_TARGETS = ("videos", "channels", "video_history")

_POLL = build_struct(poll_id=LONG)
_COUNTERS = uniform_struct(LONG, "view_count", "like_count", "comment_count")
_READING = build_struct(video_id=STRING, polled_at=TIMESTAMP)
_VIDEO_WINDOW = build_struct(window_start=TIMESTAMP, video_id=STRING)


def _append_layout(schema: StructType, partition_by: str | None = None):
    return partial(Table, schema=schema, partition_by=partition_by)


def _keyed_layout(
    schema: StructType, *key: str, partition_by: str | None = None, **options
):
    # Add the partition column to the key so filters on it are pushed down to every commit's scan.
    key = (*key, partition_by) if partition_by else key
    return partial(
        KeyedTable, schema=schema, key=key, partition_by=partition_by, **options
    )


def _hourly_layout(entry_schema: StructType, label_schema: StructType):
    # Key on all grouping columns: several groups can share a doc_id, and some have none.
    schema = build_struct(entry_schema, window_date=DATE)
    return _keyed_layout(
        schema, "window_start", *label_schema.names, partition_by="window_date"
    )


LAYOUTS = {
    # Current state and history.
    "videos": _keyed_layout(
        build_struct(schemas.VIDEOS, ARRIVAL, last_updated_text=STRING),
        "video_id",
        precedence=ARRIVAL.names,
    ),
    "channels": _keyed_layout(
        build_struct(schemas.CHANNELS, ARRIVAL), "channel_id", precedence=ARRIVAL.names
    ),
    "newest_videos": _keyed_layout(
        build_struct(schemas.VIDEOS, snapshot_id=LONG),
        "video_id",
        precedence=["last_updated", "snapshot_id"],
    ),
    "video_history": _append_layout(
        build_struct(schemas.VIDEO_HISTORY, poll_date=DATE), "poll_date"
    ),
    "compacted_history": _append_layout(
        build_struct(schemas.VIDEO_HISTORY, copies=LONG, poll_date=DATE), "poll_date"
    ),
    "distinct_readings": _append_layout(
        build_struct(_READING, _COUNTERS, poll_date=DATE), "poll_date"
    ),
    # Validated collections and search indexes.
    "video_stats": _append_layout(schemas.VIDEO_STATS),
    "channel_stats": _append_layout(schemas.CHANNEL_STATS),
    "video_analytics": _keyed_layout(schemas.VIDEO_ANALYTICS, "doc_id"),
    "channel_analytics": _keyed_layout(schemas.CHANNEL_ANALYTICS, "doc_id"),
    "superseded_video_analytics": _keyed_layout(
        schemas.VIDEO_ANALYTICS, "doc_id", *schemas.VIDEO_LABELS.names
    ),
    "superseded_channel_analytics": _keyed_layout(
        schemas.CHANNEL_ANALYTICS, "doc_id", *schemas.CHANNEL_LABELS.names
    ),
    # Time-series metrics.
    "video_hours": _hourly_layout(schemas.VIDEO_ANALYTICS, schemas.VIDEO_LABELS),
    "channel_hours": _hourly_layout(schemas.CHANNEL_ANALYTICS, schemas.CHANNEL_LABELS),
    "watermarked_windows": _keyed_layout(
        build_struct(
            _VIDEO_WINDOW,
            uniform_struct(LONG, "data_points", "total_views", "views_growth"),
        ),
        *_VIDEO_WINDOW.names,
    ),
    "sliding_growth": _keyed_layout(
        build_struct(
            build_struct(video_id=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP),
            uniform_struct(LONG, "data_points", "views_growth", "likes_growth"),
            engagement_rate=DOUBLE,
            window_date=DATE,
        ),
        *_VIDEO_WINDOW.names,
        partition_by="window_date",
    ),
    "tracking_sessions": _keyed_layout(
        build_struct(
            build_struct(
                video_id=STRING, first_polled_at=TIMESTAMP, last_polled_at=TIMESTAMP
            ),
            uniform_struct(
                LONG, "data_points", "views_growth", "least_views", "most_views"
            ),
            end_date=DATE,
        ),
        "video_id",
        "last_polled_at",
        partition_by="end_date",
        kept_if="data_points IS NOT NULL",
    ),
    "view_milestones": _keyed_layout(
        build_struct(
            video_id=STRING, milestone=LONG, reached_at=TIMESTAMP, view_count=LONG
        ),
        "video_id",
        "milestone",
    ),
    "hourly_sketches": _append_layout(
        build_struct(
            hour=TIMESTAMP, readings=LONG, videos=BinaryType(), channels=BinaryType()
        )
    ),
    # Collector and consumer bookkeeping.
    "polls": _append_layout(
        build_struct(
            _POLL,
            schemas.VIDEO_DETAILS,
            polled_at=TIMESTAMP,
            run_no=IntegerType(),
            outcome=STRING,
        ),
        "outcome",
    ),
    "waiting_answers": _append_layout(schemas.API_RESPONSES),
    "undecodable_records": _append_layout(schemas.TOPIC_RECORDS),
    "paired_answers": _append_layout(
        build_struct(
            _POLL,
            _READING,
            channel_id=STRING,
            wait_us=LONG,
            subscriber_count=LONG,
            origin=STRING,
        ),
        "origin",
    ),
    "messages": _append_layout(
        build_struct(schemas.RECORD_METADATA, decoded=BOOLEAN, message=STRING)
    ),
    "store_opening": _append_layout(uniform_struct(LONG, *STORE_TARGETS)),
    "store_ledger": _append_layout(uniform_struct(LONG, "records", *STORE_TARGETS)),
}


def open_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the maintained table ``name`` in ``folder``, whether or not it exists yet."""
    if name not in LAYOUTS:
        raise ValueError(
            f"{name!r} is none of the maintained tables: {', '.join(LAYOUTS)}"
        )
    return LAYOUTS[name](spark, f"{folder}/{name}")
