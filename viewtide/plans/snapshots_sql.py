"""DuckDB reference queries for the snapshot jobs."""

from viewtide.functions.fragments_sql import ENGAGEMENT_RATIO

IDENTIFIED_SNAPSHOTS = (
    "FROM snapshots WHERE video_id IS NOT NULL AND polled_at IS NOT NULL"
)

SNAPSHOTS_WITH_VIEWS = f"SELECT *, statistics.view_count AS views FROM ({IDENTIFIED_SNAPSHOTS}) WHERE views > 0"

LATEST_ARRIVALS = """
FROM snapshots WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY received_at DESC, snapshot_id DESC) = 1
"""

FLATTEN_SNAPSHOTS = f"""
SELECT snapshot_id, video_id, title, channel_info.id AS channel_id,
    channel_info.title AS channel_title, published_at AS publish_date,
    statistics.view_count AS view_count, statistics.like_count AS like_count,
    statistics.comment_count AS comment_count, polled_at AS event_timestamp,
    {ENGAGEMENT_RATIO} AS engagement_ratio
FROM snapshots
"""

ENRICH_WITH_CHANNEL = """
SELECT snapshot_id, video_id, channel_info.id AS channel_id, channel_info.title AS channel_title,
    c.channel_id IS NOT NULL AS channel_known,
    coalesce(c.subscriber_count, 0) AS subscriber_count,
    coalesce(c.video_count, 0) AS channel_video_count,
    coalesce(c.view_count, 0) AS channel_view_count
FROM snapshots LEFT JOIN channels c ON c.channel_id = channel_info.id
"""

INGEST_LAG = """
SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS arrivals,
    count(*) - count(lag_us) AS undated,
    count(*) FILTER (lag_us < 0) AS ahead,
    count(*) FILTER (lag_us > 3600000000) AS over_one_hour,
    list(lag_us ORDER BY lag_us NULLS LAST)[(count(lag_us) + 1) // 2] AS median_lag_us,
    list(lag_us ORDER BY lag_us NULLS LAST)[(99 * count(lag_us) + 99) // 100] AS p99_lag_us,
    max(lag_us) AS max_lag_us
FROM (SELECT received_at, epoch_us(received_at) - epoch_us(polled_at) AS lag_us FROM snapshots)
GROUP BY 1
"""
