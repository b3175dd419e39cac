"""DuckDB reference queries for the current-state jobs."""

from viewtide.plans.snapshots_sql import IDENTIFIED_SNAPSHOTS, LATEST_ARRIVALS

UPSERT_VIDEOS = f"""
WITH incoming AS (SELECT *, polled_at AS last_updated FROM ({LATEST_ARRIVALS}))
SELECT video_id, title, channel_info.id AS channel_id, published_at, category_id, duration_seconds,
    statistics.view_count AS view_count, statistics.like_count AS like_count,
    statistics.comment_count AS comment_count, last_updated, outcome
FROM (
    SELECT *, if(video_id IN (SELECT video_id FROM videos), 'updated', 'inserted') AS outcome
    FROM incoming
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM videos ANTI JOIN incoming USING (video_id)
)
"""

UPSERT_CHANNELS = """
WITH incoming AS (
    SELECT channel_info.id AS channel_id, channel_info.title AS title,
        channel_info.subscriber_count AS subscriber_count, channel_info.video_count AS video_count,
        channel_info.view_count AS view_count, polled_at AS last_updated
    FROM snapshots WHERE channel_info.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_info.id ORDER BY received_at DESC, snapshot_id DESC) = 1
)
SELECT *, if(channel_id IN (SELECT channel_id FROM channels), 'updated', 'inserted') AS outcome
FROM incoming
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM channels ANTI JOIN incoming USING (channel_id)
"""

STALE_OVERWRITES = f"""
SELECT video_id, kept.snapshot_id AS stored_snapshot_id, kept.polled_at AS stored_polled_at,
    newest.snapshot_id AS newest_snapshot_id, newest.polled_at AS newest_polled_at,
    newest.statistics.view_count - kept.statistics.view_count AS views_behind
FROM (
    SELECT DISTINCT ON (video_id) * {IDENTIFIED_SNAPSHOTS} ORDER BY received_at DESC, snapshot_id DESC
) kept
JOIN (
    SELECT DISTINCT ON (video_id) * {IDENTIFIED_SNAPSHOTS} ORDER BY polled_at DESC, snapshot_id DESC
) newest USING (video_id)
WHERE kept.polled_at < newest.polled_at
"""
