"""DuckDB reference queries for the document jobs."""

from viewtide.functions.fragments_sql import (
    normalize_timestamp_string,
    parse_decimal,
    parse_integer,
    read_time,
)
from viewtide.plans.snapshots_sql import FLATTEN_SNAPSHOTS
from viewtide.plans.windows_sql import CHANNEL_HOURLY

LOAD_VIDEO_STATS = """
SELECT doc_no, violations = '' AS accepted, violations
FROM (
    SELECT doc_no, concat_ws(',',
        if(channel_id IS NULL, 'channel_id', NULL),
        if(channel_title IS NULL, 'channel_title', NULL),
        if(like_count < 0, 'like_count', NULL),
        if(polled_at IS NULL, 'polled_at', NULL),
        if(publish_date IS NULL, 'publish_date', NULL),
        if(title IS NULL, 'title', NULL),
        if(video_id IS NULL, 'video_id', NULL),
        if(view_count < 0, 'view_count', NULL)) AS violations
    FROM video_stats
)
"""

LOAD_CHANNEL_STATS = """
SELECT doc_no, violations = '' AS accepted, violations
FROM (
    SELECT doc_no, concat_ws(',',
        if(avg_engagement < 0 OR isnan(avg_engagement), 'avg_engagement', NULL),
        if(avg_likes < 0 OR isnan(avg_likes), 'avg_likes', NULL),
        if(avg_views < 0 OR isnan(avg_views), 'avg_views', NULL),
        if(channel_id IS NULL, 'channel_id', NULL),
        if(channel_title IS NULL, 'channel_title', NULL),
        if(video_count < 0, 'video_count', NULL),
        if(window_end IS NULL, 'window_end', NULL),
        if(window_start IS NULL, 'window_start', NULL),
        if(written_at IS NULL, 'written_at', NULL)) AS violations
    FROM channel_stats
)
"""

LOAD_SNAPSHOT_DOCUMENTS = f"""
WITH video_stats AS (
    SELECT *, snapshot_id AS doc_no, event_timestamp AS polled_at FROM ({FLATTEN_SNAPSHOTS})
), channel_stats AS (SELECT *, 0 AS doc_no, window_end AS written_at FROM ({CHANNEL_HOURLY}))
SELECT collection, accepted, violations, count(*) AS documents
FROM (
    SELECT 'video_stats' AS collection, * FROM ({LOAD_VIDEO_STATS})
    UNION ALL SELECT 'channel_stats', * FROM ({LOAD_CHANNEL_STATS})
)
GROUP BY ALL
"""

NORMALIZE_TIMESTAMPS = f"""
SELECT doc_no, {normalize_timestamp_string('s.publish_date')} AS publish_date,
    {normalize_timestamp_string('s.polled_at')} AS polled_at,
    (list_count([s.publish_date, s.polled_at])
        - list_count([{read_time('s.publish_date')}, {read_time('s.polled_at')}]))::INT
        AS unreadable_fields
FROM video_stats s
"""

_NORMAL_TIMES = ", ".join(
    f"{normalize_timestamp_string(name)} AS {name}"
    for name in ("publish_date", "window_start", "window_end", "written_at")
)

_FIGURES = ", ".join(
    f"""{parse_integer(f'total_{name}')} AS total_{name},
    {parse_decimal(f'{name}_growth_rate')} AS {name}_growth_rate,
    {parse_decimal(f'{name}_per_hour')} AS {name}_per_hour"""
    for name in ("views", "likes", "comments")
)

COMPLETE_VIDEO_DOCUMENTS = f"""
SELECT video_id || '_' || window_start AS doc_id, *
FROM (
    SELECT * REPLACE (
        {_NORMAL_TIMES}, {_FIGURES}, {parse_decimal('engagement_rate')} AS engagement_rate)
    FROM video_windows
)
WHERE COLUMNS(*) IS NOT NULL
"""

COMPLETE_CHANNEL_DOCUMENTS = f"""
SELECT channel_id || '_' || window_start AS doc_id, *
FROM (SELECT * REPLACE ({_NORMAL_TIMES}) FROM channel_stats)
WHERE COLUMNS(*) IS NOT NULL
"""

PREPARE_VIDEO_DOCUMENTS = (
    f"SELECT * EXCLUDE (doc_id, doc_no) FROM ({COMPLETE_VIDEO_DOCUMENTS})"
)

PREPARE_CHANNEL_DOCUMENTS = (
    f"SELECT * EXCLUDE (doc_no) FROM ({COMPLETE_CHANNEL_DOCUMENTS})"
)
