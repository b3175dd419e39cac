"""DuckDB reference queries for the window jobs."""

from viewtide.functions.fragments_sql import format_timestamp
from viewtide.plans.snapshots_sql import FLATTEN_SNAPSHOTS


def to_video_entries(snapshots_sql: str) -> str:
    """Build SQL for hourly video metrics with document IDs from flattened snapshots."""
    return f"""
    SELECT video_id || '_' || {format_timestamp('window_start')} AS doc_id,
        video_id, title, channel_id, channel_title, publish_date,
        window_start, window_start + INTERVAL 1 HOUR AS window_end,
        max(view_count) AS total_views, max(like_count) AS total_likes,
        max(comment_count) AS total_comments,
        (total_views - min(view_count))::DOUBLE AS views_per_hour,
        (total_likes - min(like_count))::DOUBLE AS likes_per_hour,
        (total_comments - min(comment_count))::DOUBLE AS comments_per_hour,
        views_per_hour AS views_growth_rate, likes_per_hour AS likes_growth_rate,
        comments_per_hour AS comments_growth_rate, avg(engagement_ratio) AS engagement_rate
    FROM (SELECT *, date_trunc('hour', event_timestamp) AS window_start FROM ({snapshots_sql}))
    WHERE window_start IS NOT NULL
    GROUP BY window_start, video_id, title, channel_id, channel_title, publish_date
    """


def to_channel_entries(snapshots_sql: str) -> str:
    """Build SQL for hourly channel averages with document IDs from flattened snapshots."""
    return f"""
    SELECT channel_id || '_' || {format_timestamp('window_start')} AS doc_id,
        channel_id, channel_title, publish_date,
        window_start, window_start + INTERVAL 1 HOUR AS window_end,
        avg(engagement_ratio) AS avg_engagement, avg(like_count) AS avg_likes,
        avg(view_count) AS avg_views, avg(comment_count) AS avg_comments,
        count(video_id) AS video_count
    FROM (SELECT *, date_trunc('hour', event_timestamp) AS window_start FROM ({snapshots_sql}))
    WHERE window_start IS NOT NULL
    GROUP BY window_start, channel_id, channel_title, publish_date
    """


VIDEO_WINDOW_METRICS = f"""
SELECT window_hours, time_bucket(to_hours(window_hours), event_timestamp) AS window_start,
    video_id, title, channel_id, channel_title, publish_date,
    max(view_count) AS total_views, max(like_count) AS total_likes,
    max(comment_count) AS total_comments,
    total_views - min(view_count) AS views_growth, total_likes - min(like_count) AS likes_growth,
    total_comments - min(comment_count) AS comments_growth,
    views_growth / window_hours AS views_per_hour, likes_growth / window_hours AS likes_per_hour,
    comments_growth / window_hours AS comments_per_hour,
    avg(engagement_ratio) AS engagement_rate, count(video_id) AS data_points
FROM (SELECT *, unnest([1, 6, 24]) AS window_hours FROM ({FLATTEN_SNAPSHOTS}))
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

CHANNEL_HOURLY = f"""
SELECT window_start, window_end, * EXCLUDE (doc_id, window_start, window_end)
FROM ({to_channel_entries(FLATTEN_SNAPSHOTS)})
"""

CHANNEL_HOURLY_BY_VIDEO = f"""
SELECT channel_id, window_start, count(*) AS distinct_videos, sum(polls)::BIGINT AS data_points,
    avg(views) AS avg_views, sum(growth)::BIGINT AS views_growth, avg(ratio) AS avg_engagement
FROM (
    SELECT channel_id, date_trunc('hour', event_timestamp) AS window_start, video_id,
        count(*) AS polls, max(view_count) AS views, views - min(view_count) AS growth,
        avg(engagement_ratio) AS ratio
    FROM ({FLATTEN_SNAPSHOTS})
    WHERE channel_id IS NOT NULL AND video_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
)
GROUP BY 1, 2
"""
