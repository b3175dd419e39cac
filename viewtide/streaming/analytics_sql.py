"""DuckDB SQL equivalents of the hourly streams' output after processing a backlog."""

from viewtide.plans.dashboard_sql import rank_channel_titles
from viewtide.plans.messages_sql import PARSE_SNAPSHOTS
from viewtide.plans.windows_sql import to_channel_entries, to_video_entries
from viewtide.streaming.collector_sql import COLLECT_SNAPSHOTS


def _select_readings(snapshots_sql: str) -> str:
    return f"""
    SELECT *, published_at AS publish_date, polled_at AS event_timestamp,
        if(view_count > 0, (like_count::HUGEINT + comment_count) / view_count, 0.0)
            AS engagement_ratio
    FROM ({snapshots_sql})
    """


STREAM_VIDEO_ANALYTICS = to_video_entries(_select_readings(PARSE_SNAPSHOTS))

STREAM_CHANNEL_ANALYTICS = to_channel_entries(_select_readings(PARSE_SNAPSHOTS))

STREAM_HOURLY_ANALYTICS = f"""
SELECT 'video_hours' AS table_name, count(*) AS entries, min(window_start) AS covered_from,
    max(window_end) AS covered_to
FROM ({STREAM_VIDEO_ANALYTICS})
UNION ALL
SELECT 'channel_hours', count(*), min(window_start), max(window_end)
FROM ({STREAM_CHANNEL_ANALYTICS})
"""

RESPONSES_TO_TOP_CHANNELS = rank_channel_titles(
    to_channel_entries(_select_readings(COLLECT_SNAPSHOTS))
)
