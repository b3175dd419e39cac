"""DuckDB SQL equivalents of the growth jobs."""

from viewtide.functions.fragments_sql import CATEGORY, read_time
from viewtide.plans.snapshots_sql import IDENTIFIED_SNAPSHOTS, SNAPSHOTS_WITH_VIEWS

_HOURLY_VIEWS = f"""
SELECT date_trunc('hour', polled_at) AS window_start, video_id,
    max(views) - min(views) AS views_growth, max(views) AS total_views
FROM ({SNAPSHOTS_WITH_VIEWS}) GROUP BY 1, 2
"""

TRENDING_VIDEOS = f"""
WITH charts AS (
    SELECT *, row_number() OVER (
        PARTITION BY window_start ORDER BY views_growth DESC, video_id)::INT AS rank_no
    FROM ({_HOURLY_VIEWS}) WHERE views_growth > 0 QUALIFY rank_no <= 10
)
SELECT c.window_start, c.video_id, c.rank_no, p.rank_no AS previous_rank, c.views_growth,
    c.total_views
FROM charts c
LEFT JOIN charts p ON p.video_id = c.video_id AND p.window_start = c.window_start - INTERVAL 1 HOUR
"""

VIEW_SPIKES = f"""
SELECT video_id, window_start, gained AS views_gained, gained / took AS views_per_hour,
    base_gained / base_took AS baseline_per_hour
FROM (
    SELECT video_id, window_start,
        total_views - lag(total_views) OVER in_order AS gained,
        date_diff('hour', lag(window_start) OVER in_order, window_start) AS took,
        lag(total_views) OVER in_order - lag(total_views, 4) OVER in_order AS base_gained,
        date_diff('hour', lag(window_start, 4) OVER in_order, lag(window_start) OVER in_order)
            AS base_took
    FROM ({_HOURLY_VIEWS}) WINDOW in_order AS (PARTITION BY video_id ORDER BY window_start)
)
WHERE gained >= 100 AND base_gained >= 0
    AND gained::HUGEINT * base_took > base_gained::HUGEINT * 3 * took
"""

CHANNEL_DAILY_GROWTH = """
SELECT id AS channel_id, poll_date, lag(poll_date) OVER by_day AS previous_date,
    subscriber_count, video_count, view_count,
    subscriber_count - lag(subscriber_count) OVER by_day AS subscribers_change,
    video_count - lag(video_count) OVER by_day AS videos_change,
    view_count - lag(view_count) OVER by_day AS views_change
FROM (
    SELECT DISTINCT ON (id, poll_date) *
    FROM (
        SELECT unnest(channel_info), polled_at, polled_at::DATE AS poll_date, snapshot_id
        FROM snapshots
    )
    WHERE id IS NOT NULL AND polled_at IS NOT NULL
        AND (subscriber_count | video_count | view_count) <> 0
    ORDER BY polled_at DESC, snapshot_id DESC
)
WINDOW by_day AS (PARTITION BY id ORDER BY poll_date)
"""

TITLE_HISTORY = f"""
SELECT video_id, row_number() OVER by_start AS version_no, title, valid_from,
    lead(valid_from) OVER by_start AS valid_to, data_points
FROM (
    SELECT video_id, title, min(place) AS start, min(polled_at) AS valid_from,
        count(*) AS data_points
    FROM (
        SELECT video_id, title, polled_at,
            row_number() OVER (PARTITION BY video_id ORDER BY polled_at, snapshot_id) AS place,
            row_number() OVER (PARTITION BY video_id, title ORDER BY polled_at, snapshot_id)
                AS place_in_title
        FROM ({IDENTIFIED_SNAPSHOTS}) WHERE title IS NOT NULL
    )
    GROUP BY video_id, title, place - place_in_title
)
WINDOW by_start AS (PARTITION BY video_id ORDER BY start)
"""


def _views_per_hour(predicate: str) -> str:
    return f"""
    (arg_max(total_views, window_start) FILTER ({predicate})
        - arg_min(total_views, window_start) FILTER ({predicate}))
    / nullif(
        date_diff('hour', min(window_start) FILTER ({predicate}), max(window_start) FILTER ({predicate})), 0)
    """


RETITLE_EFFECTS = f"""
SELECT c.video_id, changed_in, new_title,
    {_views_per_hour('window_start <= changed_in')} AS views_per_hour_before,
    {_views_per_hour('window_start >= changed_in')} AS views_per_hour_after
FROM (
    SELECT video_id, date_trunc('hour', valid_from) AS changed_in,
        arg_max(title, version_no) AS new_title
    FROM ({TITLE_HISTORY}) WHERE version_no > 1 GROUP BY 1, 2
) c
LEFT JOIN ({_HOURLY_VIEWS}) h ON h.video_id = c.video_id
    AND window_start BETWEEN changed_in - INTERVAL 6 HOURS AND changed_in + INTERVAL 6 HOURS
GROUP BY 1, 2, 3
"""

VIEWS_BY_AGE = f"""
SELECT category AS category_id, age_hours, count(*) AS video_count,
    list(views ORDER BY views)[(count(*) + 1) // 2] AS median_views,
    list(views ORDER BY views)[(9 * count(*) + 9) // 10] AS p90_views
FROM (
    SELECT {CATEGORY} AS category, age // 3600000000 AS age_hours, video_id, max(views) AS views
    FROM (
        SELECT *, epoch_us(polled_at) - epoch_us({read_time('published_at')}) AS age FROM ({SNAPSHOTS_WITH_VIEWS})
    )
    WHERE age >= 0 GROUP BY 1, 2, 3
)
GROUP BY 1, 2
"""

VIEWS_WITH_AGE = f"""
SELECT *, (epoch_us(polled_at) - epoch_us(published)) / 3.6e9 AS age
FROM (
    SELECT video_id, polled_at, views,
        min({read_time('published_at')}) OVER (PARTITION BY video_id) AS published
    FROM ({SNAPSHOTS_WITH_VIEWS})
)
"""

GROWTH_CURVE_FIT = f"""
SELECT video_id, count(*) AS data_points, regr_slope(ln(views), ln(age)) AS growth_exponent,
    exp(regr_intercept(ln(views), ln(age)) + growth_exponent * ln(max(age))) AS fitted_views
FROM (
    SELECT video_id, polled_at, age, max(views) AS views FROM ({VIEWS_WITH_AGE})
    WHERE age > 0 GROUP BY 1, 2, 3
)
GROUP BY video_id
HAVING count(*) >= 3 AND count(DISTINCT views) >= 2
    AND max(polled_at) >= min(polled_at) + INTERVAL 1 HOUR
"""
