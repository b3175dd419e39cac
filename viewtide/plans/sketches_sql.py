"""DuckDB reference queries for the exact values that the sketch jobs estimate."""

from viewtide.functions.fragments_sql import CATEGORY, ENGAGEMENT_RATIO, TAGS

EXACT_TRACKED_COUNTS = """
SELECT grain, CASE grain WHEN 'hour' THEN date_trunc('hour', polled_at)
                         WHEN 'day' THEN date_trunc('day', polled_at) END AS period_start,
    count(*) AS readings, count(DISTINCT video_id) AS videos,
    count(DISTINCT channel_info.id) AS channels
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM snapshots WHERE polled_at IS NOT NULL)
GROUP BY 1, 2
"""

ENGAGEMENT_RATIOS = f"""
SELECT category, list(ratio) AS ratios
FROM (SELECT {CATEGORY} AS category, {ENGAGEMENT_RATIO} AS ratio FROM snapshots)
WHERE ratio IS NOT NULL GROUP BY 1
"""

FREQUENT_TAGS = f"""
SELECT poll_date, tag, day_snapshots, count(*) AS approx_count
FROM (
    SELECT poll_date, day_snapshots, unnest({TAGS}) AS tag
    FROM (
        SELECT tags, polled_at::DATE AS poll_date,
            count(*) OVER (PARTITION BY polled_at::DATE) AS day_snapshots
        FROM snapshots WHERE polled_at IS NOT NULL
    )
)
GROUP BY ALL HAVING 50 * count(*) >= day_snapshots
"""
