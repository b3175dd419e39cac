"""DuckDB reference queries for the summary jobs."""

from viewtide.defaults import FEED_NOW
from viewtide.functions.fragments_sql import (
    ENGAGEMENT_RATIO,
    instant,
    mean,
    read_time,
    total,
)

CHANNEL_ENGAGEMENT = f"""
SELECT channel_id, channel_title, {mean('avg_engagement')} AS overall_engagement,
    {mean('avg_likes')} AS overall_likes, {mean('avg_views')} AS overall_views,
    {total('video_count')} AS total_videos,
    min({read_time('window_start')}) AS first_seen, max({read_time('window_end')}) AS last_seen
FROM channel_stats GROUP BY ALL
"""

VIDEO_TRENDS = f"""
SELECT video_id, title, channel_id, channel_title, publish_date,
    avg(view_count) AS avg_views, avg(like_count) AS avg_likes,
    max(view_count) - min(view_count) AS view_growth,
    max(like_count) - min(like_count) AS like_growth, count(*) AS data_points,
    min({read_time('polled_at')}) AS first_tracked, max({read_time('polled_at')}) AS last_tracked
FROM video_stats GROUP BY ALL
"""

TOP_VIDEOS = """
SELECT title, row_number() OVER (ORDER BY max_views DESC, title)::INT AS rank_no, max_views
FROM (SELECT title, max(statistics.view_count) AS max_views FROM snapshots GROUP BY title)
WHERE length(title) <= 256 AND max_views IS NOT NULL
QUALIFY rank_no <= 10
"""

ENGAGEMENT_HISTOGRAM = f"""
SELECT bucket_size, date_trunc(bucket_size, polled_at) AS bucket_start, count(*) AS doc_count,
    avg({ENGAGEMENT_RATIO}) AS avg_engagement
FROM (SELECT polled_at, statistics, unnest(['hour', 'day', 'week']) AS bucket_size FROM snapshots)
WHERE polled_at BETWEEN {instant(FEED_NOW)} - INTERVAL 1 YEAR AND {instant(FEED_NOW)}
GROUP BY 1, 2
"""
