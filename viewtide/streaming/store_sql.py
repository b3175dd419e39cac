"""DuckDB reference queries for the topic consumers."""

from viewtide import schemas
from viewtide.plans.messages_sql import MESSAGES


def _build_not_null_predicate(*paths: str) -> str:
    return " AND ".join(
        f"coalesce(json_type(doc, '$.{path}'), 'NULL') <> 'NULL'" for path in paths
    )


RAW_MESSAGES = f"""
SELECT *, doc ->> 'video_id' AS video_id, doc ->> '$.channel_info.id' AS channel_id,
    {_build_not_null_predicate(*schemas.MESSAGE.names)} AS fits_videos,
    {_build_not_null_predicate('video_id', 'timestamp', 'statistics')} AS fits_video_history,
    {_build_not_null_predicate('timestamp', *(f'channel_info.{name}' for name in schemas.CHANNEL_INFO.names))}
        AS fits_channels
FROM ({MESSAGES}) WHERE topic = 'raw_stats'
"""


def _build_report_query(target: str, key: str, union_operator: str) -> str:
    return f"""
    SELECT '{target}' AS target, (SELECT count(*) FROM {target}) AS rows_before,
        count(*) FILTER (fits_{target}) AS accepted, count(*) FILTER (NOT fits_{target}) AS skipped,
        (SELECT count(*) FROM (
            SELECT {key} FROM {target} {union_operator} SELECT {key} FROM raw WHERE fits_{target}
        )) AS rows_after
    FROM raw
    """


STORE_SNAPSHOT_STREAM = f"""
WITH raw AS ({RAW_MESSAGES})
{_build_report_query('videos', 'video_id', 'UNION')}
UNION ALL {_build_report_query('channels', 'channel_id', 'UNION')}
UNION ALL {_build_report_query('video_history', 'video_id', 'UNION ALL')}
"""

READ_TOPICS_EXCLUDING = f"""
SELECT topic, shard_no, record_offset, appended_at, coalesce(json_valid(text), false) AS decoded,
    if(decoded, text, NULL) AS message
FROM ({MESSAGES})
WHERE topic NOT IN (
    '__consumer_offsets', 'local-connect-config', 'local-connect-offsets', 'local-connect-status')
"""
