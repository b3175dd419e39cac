"""DuckDB SQL equivalents of the history jobs."""

from viewtide import defaults
from viewtide.functions.fragments_sql import instant

APPEND_VIDEO_HISTORY = """
SELECT video_id, polled_at, polled_at::DATE AS poll_date, unnest(statistics)
FROM (
    FROM video_history
    UNION ALL
    SELECT video_id, polled_at, statistics FROM snapshots
    WHERE video_id IS NOT NULL AND polled_at IS NOT NULL AND statistics IS NOT NULL
)
"""

_READINGS = """
SELECT video_id, polled_at, unnest(statistics) FROM video_history
WHERE video_id IS NOT NULL AND polled_at IS NOT NULL
"""

COMPACT_VIDEO_HISTORY = f"""
SELECT DISTINCT ON (video_id, polled_at) *,
    count(*) OVER (PARTITION BY video_id, polled_at) AS copies
FROM ({_READINGS})
ORDER BY view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
    favorite_count DESC NULLS LAST
"""

VIDEOS_AS_OF = f"""
SELECT DISTINCT ON (video_id) video_id, polled_at, view_count, like_count, comment_count
FROM ({_READINGS} UNION ALL SELECT video_id, polled_at, unnest(statistics) FROM snapshots)
WHERE video_id IS NOT NULL AND view_count IS NOT NULL AND polled_at <= {instant(defaults.REWIND_TO)}
ORDER BY polled_at DESC, view_count DESC, like_count DESC NULLS LAST, comment_count DESC NULLS LAST
"""

COUNTER_DELTAS = f"""
SELECT *, views_delta / ((epoch_us(polled_at) - epoch_us(previous_polled_at)) / 3.6e9)
        AS views_per_hour,
    coalesce(views_delta < 0 OR likes_delta < 0 OR comments_delta < 0, false) AS counter_fell
FROM (
    SELECT video_id, polled_at, lag(polled_at) OVER in_order AS previous_polled_at,
        max(view_count) - lag(max(view_count)) OVER in_order AS views_delta,
        max(like_count) - lag(max(like_count)) OVER in_order AS likes_delta,
        max(comment_count) - lag(max(comment_count)) OVER in_order AS comments_delta
    FROM ({_READINGS}) GROUP BY video_id, polled_at
    WINDOW in_order AS (PARTITION BY video_id ORDER BY polled_at)
)
"""

HOURLY_COUNTER_GRID = f"""
WITH observed AS (
    SELECT video_id, date_trunc('hour', polled_at) AS seen,
        last(view_count ORDER BY polled_at, view_count) AS closing_views
    FROM ({_READINGS}) WHERE view_count IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT video_id, unnest(generate_series(min(seen), max(seen), INTERVAL 1 HOUR)) AS window_start
    FROM observed GROUP BY video_id
)
SELECT grid.video_id, window_start, closing_views,
    closing_views - lag(closing_views) OVER (PARTITION BY grid.video_id ORDER BY window_start)
        AS net_growth,
    window_start > seen AS carried
FROM grid ASOF JOIN observed ON grid.video_id = observed.video_id AND window_start >= seen
WHERE window_start <= seen + INTERVAL 24 HOURS
"""
