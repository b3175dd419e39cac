"""Builders of synthetic rows for tests that define their input explicitly."""

import json
from datetime import datetime
from itertools import count

from viewtide import schemas

_NUMBERS = count(1)


def make_snapshot(
    video_id, polled_at: datetime, views=100, likes=10, comments=0, **overrides
) -> dict:
    """Build a snapshot with all 21 fields. ``received_at`` defaults to ``polled_at``."""
    string_fields = (
        field.name
        for field in schemas.VIDEO_DETAILS
        if field.dataType == schemas.STRING
    )
    return {
        **dict.fromkeys(string_fields, "text"),
        "snapshot_id": next(_NUMBERS),
        "received_at": polled_at,
        "video_id": video_id,
        "channel_info": dict(
            zip(schemas.CHANNEL_INFO.names, ("channel", "Channel", 5, 6, 7))
        ),
        "published_at": "2025-03-10T00:00:00Z",
        "thumbnails": {},
        "tags": [],
        "duration_seconds": 60,
        "licensed_content": False,
        "embeddable": True,
        "topic_categories": [],
        "statistics": dict(zip(schemas.STATISTICS.names, (views, likes, comments, 0))),
        "polled_at": polled_at,
        **overrides,
    }


def make_log_record(
    topic: str, snapshot: dict, without: tuple[str, ...] = (), **overrides
) -> dict:
    """Serialize a snapshot as a log record at the next offset."""
    message = {
        name: snapshot[name]
        for name in schemas.VIDEO_DETAILS.names
        if name not in without
    }
    message["timestamp"] = snapshot["polled_at"].replace(tzinfo=None).isoformat()
    return {
        "topic": topic,
        "shard_no": 0,
        "record_offset": next(_NUMBERS),
        "appended_at": snapshot["received_at"],
        "payload": json.dumps(message).encode(),
        **overrides,
    }


def make_poll_responses(
    poll_id: int,
    video_id: str,
    fetched_at: datetime,
    views=100,
    likes=10,
    title="Channel",
):
    """Build valid API responses for one poll: the video response, then the channel response."""
    snippet = {
        "title": "Video",
        "channelId": title.lower(),
        "channelTitle": title,
        "publishedAt": "2025-03-10T00:00:00Z",
    }
    statistics = {"viewCount": str(views), "likeCount": str(likes)}
    items = {
        ("videos", video_id): {"snippet": snippet, "statistics": statistics},
        ("channels", title.lower()): {"statistics": {"subscriberCount": "5"}},
    }
    return [
        {
            "poll_id": poll_id,
            "endpoint": endpoint,
            "resource_id": resource_id,
            "fetched_at": fetched_at,
            "body": json.dumps({"items": [item]}),
        }
        for (endpoint, resource_id), item in items.items()
    ]
