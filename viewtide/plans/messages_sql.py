"""DuckDB reference queries for the message jobs."""

from viewtide.functions.fragments_sql import (
    extract_json_counter,
    parse_json_object,
    read_time,
)

MESSAGES = f"""
SELECT *, {parse_json_object('text')} AS doc
FROM (SELECT *, try(decode(payload)) AS text FROM topic_records)
"""

PARSE_SNAPSHOTS = f"""
SELECT shard_no, record_offset, doc IS NOT NULL AS parsed,
    doc ->> 'video_id' AS video_id, doc ->> 'title' AS title,
    doc ->> 'published_at' AS published_at,
    doc ->> '$.channel_info.id' AS channel_id, doc ->> '$.channel_info.title' AS channel_title,
    {extract_json_counter('doc', 'channel_info.subscriber_count')} AS subscriber_count,
    {extract_json_counter('doc', 'channel_info.video_count')} AS channel_video_count,
    {extract_json_counter('doc', 'channel_info.view_count')} AS channel_view_count,
    {extract_json_counter('doc', 'statistics.view_count')} AS view_count,
    {extract_json_counter('doc', 'statistics.like_count')} AS like_count,
    {extract_json_counter('doc', 'statistics.comment_count')} AS comment_count,
    {extract_json_counter('doc', 'statistics.favorite_count')} AS favorite_count,
    {read_time("(doc ->> 'timestamp')")} AS polled_at
FROM ({MESSAGES}) WHERE topic = 'stats_for_processing'
"""

PUBLISH_SNAPSHOTS = """
SELECT unnest(['raw_stats', 'stats_for_processing']) AS topic, 21 AS member_count, video_id, title,
    channel_info.id AS channel_id, statistics.view_count AS view_count, len(tags)::INT AS tag_count,
    cardinality(thumbnails)::INT AS thumbnail_count, polled_at
FROM snapshots
"""

RECONCILE_TOPICS = f"""
SELECT doc ->> 'video_id' AS video_id, doc ->> 'timestamp' AS timestamp_text,
    count(*) FILTER (topic = 'raw_stats') AS raw_copies,
    count(*) FILTER (topic = 'stats_for_processing') AS processing_copies,
    CASE WHEN raw_copies = 0 THEN 'missing_in_raw'
         WHEN processing_copies = 0 THEN 'missing_in_processing' ELSE 'repeated' END AS finding
FROM ({MESSAGES})
WHERE topic IN ('raw_stats', 'stats_for_processing')
    AND json_type(doc, '$.video_id') = 'VARCHAR' AND json_type(doc, '$.timestamp') = 'VARCHAR'
GROUP BY 1, 2 HAVING raw_copies <> 1 OR processing_copies <> 1
"""

TOPIC_INVENTORY = """
SELECT topic, shard_no, count(*) AS records,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM (
    SELECT *, record_offset - 1
        - lag(record_offset) OVER (PARTITION BY topic, shard_no ORDER BY record_offset) AS gap
    FROM topic_records
)
GROUP BY topic, shard_no
"""
