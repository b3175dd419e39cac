"""DuckDB reference queries for the catalog jobs."""

from viewtide.functions.fragments_sql import CATEGORY, ENGAGEMENT_RATIO, TAGS, total

_REACH_AGGREGATES = f"""
count(*) AS video_count, count(DISTINCT channel_info.id) AS channel_count,
{total('statistics.view_count')} AS total_views, avg({ENGAGEMENT_RATIO}) AS avg_engagement
"""

TAG_ENGAGEMENT = f"""
SELECT tag, {_REACH_AGGREGATES} FROM (SELECT *, unnest({TAGS}) AS tag FROM videos) GROUP BY tag
"""

CATEGORY_ROLLUP = f"""
SELECT ['detail', 'category', 'total'][1 + grouping(category) + grouping(length_band)] AS grain,
    category AS category_id, length_band, {_REACH_AGGREGATES}
FROM (
    SELECT channel_info, statistics, {CATEGORY} AS category,
        CASE WHEN duration_seconds BETWEEN 1 AND 60 THEN 'short'
             WHEN duration_seconds BETWEEN 61 AND 1200 THEN 'medium'
             WHEN duration_seconds > 1200 THEN 'long' ELSE 'unknown' END AS length_band
    FROM videos
)
GROUP BY ROLLUP (category, length_band)
"""

CHANNEL_TOP_VIDEOS = """
SELECT channel_id, video_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY views DESC, video_id)::INT AS rank_no,
    v.title, views AS view_count, views / sum(views) OVER (PARTITION BY channel_id) AS view_share,
    if(subscriber_count > 0, views / subscriber_count, NULL) AS views_per_subscriber
FROM (SELECT *, channel_info.id AS channel_id, statistics.view_count AS views FROM videos) v
LEFT JOIN channels USING (channel_id)
WHERE channel_id IS NOT NULL AND views > 0
QUALIFY rank_no <= 3
"""
