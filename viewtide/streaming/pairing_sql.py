"""DuckDB reference query for the join of video and channel responses."""

from viewtide.functions.fragments_sql import parse_count
from viewtide.plans.collection_sql import PARSED_RESPONSES

STREAM_CHANNEL_LOOKUP = f"""
SELECT v.poll_id, v.resource_id AS video_id, v.fetched_at AS polled_at, c.resource_id AS channel_id,
    epoch_us(c.fetched_at) - epoch_us(v.fetched_at) AS wait_us,
    {parse_count("(c.item ->> '$.statistics.subscriberCount')")} AS subscriber_count
FROM api_responses v
LEFT JOIN (FROM ({PARSED_RESPONSES}) WHERE endpoint = 'channels') c ON c.poll_id = v.poll_id
    AND c.fetched_at BETWEEN v.fetched_at AND v.fetched_at + INTERVAL 60 SECONDS
WHERE v.endpoint = 'videos'
"""
