"""DuckDB reference query for the poll planning job."""

from viewtide.defaults import FEED_NOW
from viewtide.functions.fragments_sql import instant, read_time
from viewtide.plans.snapshots_sql import SNAPSHOTS_WITH_VIEWS

_NOW = instant(FEED_NOW)

PLAN_NEXT_POLLS = f"""
WITH recent AS (
    SELECT *, min({read_time('published_at')}) OVER video AS published
    FROM ({SNAPSHOTS_WITH_VIEWS}) WHERE polled_at <= {_NOW}
    WINDOW video AS (PARTITION BY video_id)
    QUALIFY polled_at >= date_trunc('hour', max(polled_at) OVER video) - INTERVAL 48 HOURS
),
paces AS (
    SELECT video_id, max(polled_at) AS last_polled_at,
        (epoch_us(last_polled_at) - epoch_us(min(polled_at))) / 3.6e9 AS watched,
        (epoch_us(last_polled_at) - epoch_us(min(published))) / 3.6e9 AS age,
        CASE WHEN watched < 1 AND age >= 0 THEN max(views) / greatest(age, 1)
             ELSE (max(views) - min(views)) / greatest(watched, 1) END AS views_per_hour
    FROM recent GROUP BY video_id
)
SELECT video_id, last_polled_at, views_per_hour,
    views_per_hour * ((epoch_us({_NOW}) - epoch_us(last_polled_at)) / 3.6e9) AS unseen_views,
    row_number() OVER (ORDER BY unseen_views DESC, last_polled_at, video_id)::INT AS rank_no
FROM paces QUALIFY rank_no <= 100
"""
