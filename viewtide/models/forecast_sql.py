"""DuckDB reference query for the videos scored by the forecast and their observed views."""

from viewtide import defaults
from viewtide.functions.fragments_sql import instant
from viewtide.plans.growth_sql import VIEWS_WITH_AGE

FIRST_DAYS = f"""
SELECT video_id, max(views) FILTER (age BETWEEN 0 AND 6) AS early_views,
    max(views) FILTER (age BETWEEN 18 AND 24) AS actual_views
FROM ({VIEWS_WITH_AGE}) WHERE published >= {instant(defaults.FORECAST_TRAIN_BEFORE)}
GROUP BY video_id HAVING early_views IS NOT NULL
"""
