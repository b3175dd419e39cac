"""DuckDB reference queries for the replay jobs."""

from viewtide.defaults import (
    CHANNEL_RESPONSES_CUTOFF,
    VIDEO_RESPONSES_CUTOFF,
    WINDOW_CUTOFFS,
)
from viewtide.functions.fragments_sql import instant, extract_json_counter
from viewtide.plans.collection_sql import POLLS
from viewtide.streaming.store_sql import RAW_MESSAGES

_DELIVERY_NUMBER = " + ".join(
    f"(received_at >= {instant(cutoff)})::INT" for cutoff in WINDOW_CUTOFFS
)

STREAM_LATE_SNAPSHOTS = f"""
SELECT window_start, video_id, count(video_id) AS data_points, max(views) AS total_views,
    max(views) - min(views) AS views_growth
FROM (
    SELECT date_trunc('hour', polled_at) AS window_start, video_id, statistics.view_count AS views,
        max(polled_at) OVER (
            ORDER BY {_DELIVERY_NUMBER} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 1 HOUR AS watermark
    FROM snapshots WHERE polled_at IS NOT NULL
)
WHERE watermark IS NULL OR window_start + INTERVAL 1 HOUR > watermark
GROUP BY window_start, video_id
"""

STORE_STREAM_RESTART = f"""
WITH raw AS ({RAW_MESSAGES})
FROM (SELECT video_id, count(*) AS history_rows FROM raw WHERE fits_video_history GROUP BY video_id)
LEFT JOIN (
    SELECT DISTINCT ON (video_id) video_id, doc ->> 'title' AS title,
        {extract_json_counter('doc', 'statistics.view_count')} AS view_count,
        doc ->> 'timestamp' AS last_updated
    FROM raw WHERE fits_videos ORDER BY appended_at DESC, shard_no DESC, record_offset DESC
) USING (video_id)
"""

COLLECT_NEW_RESPONSES = f"""
SELECT poll_id,
    CASE WHEN reason IN ('video_call_failed', 'video_not_found', 'missing_field') THEN video_run
         WHEN channel_run IS NOT NULL THEN greatest(video_run, channel_run) END AS run_no,
    CASE WHEN run_no IS NULL THEN 'waiting' WHEN reason IS NULL THEN 'published' ELSE 'failed' END
        AS outcome
FROM (
    SELECT poll_id,
        min(if(fetched_at < {instant(VIDEO_RESPONSES_CUTOFF)}, 1, 2))
            FILTER (endpoint = 'videos') AS video_run,
        min(if(fetched_at < {instant(CHANNEL_RESPONSES_CUTOFF)}, 1, 2))
            FILTER (endpoint = 'channels') AS channel_run
    FROM api_responses WHERE endpoint IN ('videos', 'channels') GROUP BY poll_id
)
JOIN ({POLLS}) USING (poll_id)
"""
