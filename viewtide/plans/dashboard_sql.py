"""DuckDB reference queries for the dashboard jobs."""

from viewtide.defaults import DASHBOARD_CHANNEL, DASHBOARD_NOW
from viewtide.functions.fragments_sql import instant, mean, read_time, total

_NOW = instant(DASHBOARD_NOW)


def _select_recent(table: str, time_col: str, hours: int = 24) -> str:
    return f"""
    FROM (SELECT * REPLACE ({read_time(time_col)} AS {time_col}) FROM {table})
    WHERE {time_col} BETWEEN {_NOW} - INTERVAL {hours} HOURS AND {_NOW}
    """


def rank_channel_titles(stats_query: str) -> str:
    """Build a query for the top ten titles by mean engagement in the hourly channel stats."""
    return f"""
    SELECT channel_title,
        row_number() OVER (ORDER BY avg_engagement DESC NULLS LAST, channel_title)::INT AS rank_no,
        * EXCLUDE (channel_title)
    FROM (
        SELECT channel_title, {mean('s.avg_engagement')} AS avg_engagement,
            {mean('s.avg_likes')} AS avg_likes, {mean('s.avg_views')} AS avg_views,
            {total('video_count')} AS video_count
        FROM ({stats_query}) s WHERE channel_title IS NOT NULL GROUP BY channel_title
    )
    QUALIFY rank_no <= 10
    """


_STATS = _select_recent("channel_stats", "written_at")
_READINGS = _select_recent("video_stats", "polled_at")

_EARLIEST_PER_TITLE = f"""
SELECT DISTINCT ON (channel_title) * FROM ({_STATS}) WHERE channel_title IS NOT NULL
ORDER BY written_at, doc_no
"""

_OVERVIEW_METRICS = f"""
count(DISTINCT channel_id) AS total_channels, {total('video_count')} AS total_videos,
{mean('s.avg_engagement')} AS avg_engagement, trunc({mean('s.avg_likes')})::BIGINT AS avg_likes
"""

REFRESH_CHANNEL_DASHBOARD = f"""
WITH selected AS ({_EARLIEST_PER_TITLE} LIMIT 1)
SELECT {_OVERVIEW_METRICS},
    (SELECT channel_title FROM selected) AS selected_title,
    (SELECT channel_id FROM selected) AS selected_channel_id,
    (SELECT count(*) FROM ({_READINGS}) JOIN selected USING (channel_id)) AS detail_rows
FROM ({_STATS}) s HAVING count(*) > 0
"""

CHANNEL_STATS_RANGE = f"""
SELECT doc_no, row_number() OVER (ORDER BY written_at, doc_no) AS row_no, written_at, channel_id,
    channel_title, avg_engagement, avg_likes, avg_views, video_count, window_start, window_end
FROM ({_STATS})
"""

VIDEO_STATS_RANGE = f"""
SELECT doc_no, row_number() OVER (ORDER BY polled_at, doc_no) AS row_no, polled_at, video_id, title,
    view_count, like_count
FROM ({_READINGS}) WHERE channel_id = '{DASHBOARD_CHANNEL}'
"""

OVERVIEW_BY_HOURS = f"""
SELECT range_hours::INT AS range_hours, {_OVERVIEW_METRICS}
FROM generate_series(1, 72) ranges(range_hours)
JOIN ({_select_recent('channel_stats', 'written_at', 72)}) s
    ON written_at >= {_NOW} - to_hours(range_hours)
GROUP BY 1
"""

TOP_CHANNELS = rank_channel_titles(_STATS)

ENGAGEMENT_SERIES = f"""
SELECT channel_title,
    row_number() OVER (PARTITION BY channel_title ORDER BY written_at, doc_no) AS point_no,
    written_at, avg_engagement
FROM ({_STATS}) WHERE channel_title IS NOT NULL
"""

CHANNEL_OPTIONS = f"""
SELECT channel_title, row_number() OVER (ORDER BY written_at, doc_no) AS option_no,
    written_at AS first_seen
FROM ({_EARLIEST_PER_TITLE})
"""

CHANNEL_DRILLDOWN = f"""
SELECT f.channel_title, channel_id, r.doc_no,
    row_number() OVER (PARTITION BY f.channel_title ORDER BY polled_at, r.doc_no) AS point_no,
    title, view_count, like_count, polled_at
FROM ({_EARLIEST_PER_TITLE}) f JOIN ({_READINGS}) r USING (channel_id)
"""
