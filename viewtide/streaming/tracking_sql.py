"""DuckDB reference queries for the snapshot tracking jobs."""

from viewtide.functions.fragments_sql import ENGAGEMENT_RATIO
from viewtide.plans.snapshots_sql import IDENTIFIED_SNAPSHOTS

_READINGS = f"SELECT video_id, polled_at, unnest(statistics), {ENGAGEMENT_RATIO} AS ratio {IDENTIFIED_SNAPSHOTS}"

STREAM_DROP_REDELIVERIES = f"""
SELECT DISTINCT video_id, polled_at, view_count, like_count, comment_count FROM ({_READINGS})
"""

STREAM_NEWEST_VIDEO_STATE = f"""
SELECT DISTINCT ON (video_id) video_id, title, channel_info.id AS channel_id,
    statistics.view_count AS view_count, statistics.like_count AS like_count,
    statistics.comment_count AS comment_count, last_updated
FROM (FROM videos UNION ALL BY NAME SELECT *, polled_at AS last_updated {IDENTIFIED_SNAPSHOTS})
ORDER BY last_updated DESC NULLS LAST, snapshot_id DESC NULLS LAST
"""

STREAM_SLIDING_GROWTH = f"""
SELECT video_id, window_start, window_start + INTERVAL 3 HOURS AS window_end,
    count(*) AS data_points, max(view_count) - min(view_count) AS views_growth,
    max(like_count) - min(like_count) AS likes_growth, avg(ratio) AS engagement_rate
FROM (
    SELECT *, date_trunc('hour', polled_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM ({_READINGS})
)
GROUP BY video_id, window_start
"""

STREAM_TRACKING_SESSIONS = f"""
SELECT video_id, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
    count(*) AS data_points, max(view_count) - min(view_count) AS views_growth
FROM (
    SELECT *, count(*) FILTER (polled_at > previous + INTERVAL 1 HOUR)
        OVER (PARTITION BY video_id ORDER BY polled_at) AS session_no
    FROM (
        SELECT *, lag(polled_at) OVER (PARTITION BY video_id ORDER BY polled_at) AS previous
        FROM ({_READINGS})
    )
)
GROUP BY video_id, session_no
"""

STREAM_VIEW_MILESTONES = f"""
SELECT DISTINCT ON (video_id, milestone) video_id, milestone, polled_at AS reached_at, view_count
FROM (SELECT *, pow(10, unnest(generate_series(3, 9)))::BIGINT AS milestone FROM ({_READINGS}))
WHERE view_count >= milestone
ORDER BY polled_at, view_count DESC
"""
