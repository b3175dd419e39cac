"""DuckDB reference query for the consumer lag report."""

CONSUMER_LAG = """
WITH last AS (
    SELECT DISTINCT ON (group_id, topic, shard_no) * EXCLUDE (commit_id) FROM offset_commits
    ORDER BY committed_at DESC, commit_id DESC
),
places AS (
    SELECT group_id, topic, shard_no FROM last
    UNION SELECT group_id, topic, r.shard_no FROM last JOIN topic_records r USING (topic)
)
SELECT group_id, topic, shard_no, committed_offset, committed_at, member_id, client_id, client_host,
    max(record_offset) AS last_offset, count(record_offset) FILTER (pending) AS lag_records,
    min(appended_at) FILTER (pending) AS oldest_pending_at,
    coalesce(epoch_us(max(appended_at)) - epoch_us(oldest_pending_at), 0) AS lag_us
FROM (
    SELECT *, coalesce(record_offset >= committed_offset, true) AS pending
    FROM places
    LEFT JOIN last USING (group_id, topic, shard_no)
    LEFT JOIN topic_records USING (topic, shard_no)
)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""
