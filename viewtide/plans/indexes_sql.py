"""DuckDB SQL equivalents of the index jobs."""

from viewtide.functions.fragments_sql import (
    ENGAGEMENT_RATIO,
    normalize_timestamp_string,
    parse_integer,
    read_time,
)
from viewtide.plans.documents_sql import (
    COMPLETE_CHANNEL_DOCUMENTS,
    COMPLETE_VIDEO_DOCUMENTS,
)
from viewtide.plans.snapshots_sql import FLATTEN_SNAPSHOTS
from viewtide.plans.windows_sql import to_channel_entries, to_video_entries
from viewtide.schemas import CHANNEL_LABELS, VIDEO_LABELS

_TIMESTAMP_COLUMNS = ("window_start", "window_end", "written_at")
_HAS_VALID_TIMESTAMPS = f"list_count([{', '.join(map(read_time, ('publish_date', *_TIMESTAMP_COLUMNS)))}]) = 4"


def _sync_report(index_name: str, source_table: str, complete_docs_sql: str) -> str:
    return f"""
    SELECT '{index_name}' AS index_name, offered AS source_docs, offered - complete AS rejected,
        already_present, failed, remaining - inserted AS superseded, inserted,
        index_before, index_before + inserted AS index_after
    FROM (
        SELECT (SELECT count(*) FROM {source_table}) AS offered, count(*) AS complete,
            (SELECT count(*) FROM {index_name}) AS index_before,
            count(*) FILTER (present) AS already_present,
            count(*) FILTER (NOT present AND NOT readable) AS failed,
            count(*) FILTER (NOT present AND readable) AS remaining,
            count(DISTINCT doc_id) FILTER (NOT present AND readable) AS inserted
        FROM (
            SELECT doc_id, doc_id IN (SELECT doc_id FROM {index_name}) AS present,
                {_HAS_VALID_TIMESTAMPS} AS readable
            FROM ({complete_docs_sql})
        )
    )
    """


def _build_upsert_query(
    index_name: str, entries_sql: str, group_cols: list[str], select_list: str
) -> str:
    group_key = f"({', '.join(group_cols)})"
    return f"""
    WITH last AS (
        SELECT {group_cols[0]}, date_trunc('hour', polled_at) AS window_start,
            arg_max({group_key}, (received_at, snapshot_id)) AS winner
        FROM (
            SELECT *, channel_info.id AS channel_id, channel_info.title AS channel_title,
                published_at AS publish_date
            FROM snapshots
        )
        GROUP BY 1, 2
    ),
    incoming AS (FROM ({entries_sql}) JOIN last USING ({group_cols[0]}, window_start))
    SELECT {select_list},
        CASE WHEN {group_key} IS DISTINCT FROM winner THEN 'superseded'
             WHEN doc_id IN (SELECT doc_id FROM {index_name}) THEN 'replaced' ELSE 'inserted' END
            AS outcome
    FROM incoming
    UNION ALL
    SELECT {select_list}, 'kept' FROM {index_name} ANTI JOIN incoming USING (doc_id)
    """


SYNC_SEARCH_INDEXES = f"""
{_sync_report('video_analytics', 'video_windows', COMPLETE_VIDEO_DOCUMENTS)}
UNION ALL
{_sync_report('channel_analytics', 'channel_stats', COMPLETE_CHANNEL_DOCUMENTS)}
"""

MISSING_DOCUMENTS = f"""
SELECT doc_id, count(*) AS versions, max(doc_no) AS latest_doc_no, arg_max(title, doc_no) AS title,
    arg_max(total_views, doc_no) AS total_views
FROM ({COMPLETE_VIDEO_DOCUMENTS}) WHERE doc_id NOT IN (SELECT doc_id FROM video_analytics)
GROUP BY doc_id
"""

INDEX_DRIFT = f"""
SELECT doc_id,
    CASE WHEN i.doc_id IS NULL THEN 'source_only' WHEN s.doc_id IS NULL THEN 'index_only'
         WHEN source_views IS NOT DISTINCT FROM i.total_views
             AND s.title IS NOT DISTINCT FROM i.title THEN 'same'
         ELSE 'differs' END AS finding,
    source_views, i.total_views AS index_views
FROM (
    SELECT DISTINCT ON (doc_id) video_id || '_' || {normalize_timestamp_string('window_start')} AS doc_id,
        title, {parse_integer('total_views')} AS source_views
    FROM video_windows WHERE video_id IS NOT NULL AND ({read_time('window_start')}) IS NOT NULL
    ORDER BY doc_no DESC
) s
FULL JOIN video_analytics i USING (doc_id)
"""

REPAIR_VIDEO_INDEX = f"""
SELECT d.* EXCLUDE (doc_no)
    REPLACE ({', '.join(read_time('d.' + name) + ' AS ' + name for name in _TIMESTAMP_COLUMNS)})
FROM (
    SELECT DISTINCT ON (doc_id) * FROM ({COMPLETE_VIDEO_DOCUMENTS}) WHERE {_HAS_VALID_TIMESTAMPS}
    ORDER BY written_at DESC, doc_no DESC
) d
JOIN video_analytics i
    ON i.doc_id = d.doc_id AND coalesce(i.written_at <= {read_time('d.written_at')}, true)
WHERE i.title IS DISTINCT FROM d.title OR i.total_views IS DISTINCT FROM d.total_views
    OR i.total_likes IS DISTINCT FROM d.total_likes
    OR i.total_comments IS DISTINCT FROM d.total_comments
"""

_LABELLED_HISTORY = f"""
SELECT h.*, title, channel_info.id AS channel_id, channel_info.title AS channel_title,
    published_at AS publish_date
FROM (
    SELECT video_id, polled_at AS event_timestamp, unnest(statistics), {ENGAGEMENT_RATIO} AS engagement_ratio
    FROM video_history
) h
JOIN videos USING (video_id)
"""

BACKFILL_VIDEO_INDEX = f"""
SELECT doc_id, video_id, title, channel_id, channel_title, publish_date, window_start,
    total_views, total_likes, total_comments, views_per_hour, engagement_rate
FROM (FROM ({to_video_entries(_LABELLED_HISTORY)}) WHERE COLUMNS(*) IS NOT NULL)
WHERE doc_id NOT IN (SELECT doc_id FROM video_analytics)
"""

UPSERT_VIDEO_WINDOWS = _build_upsert_query(
    "video_analytics",
    to_video_entries(FLATTEN_SNAPSHOTS),
    VIDEO_LABELS.names,
    """doc_id, video_id, title, channel_id, channel_title, publish_date, window_start,
    total_views, views_growth_rate, engagement_rate""",
)

UPSERT_CHANNEL_WINDOWS = _build_upsert_query(
    "channel_analytics",
    to_channel_entries(FLATTEN_SNAPSHOTS),
    CHANNEL_LABELS.names,
    """doc_id, channel_id, channel_title, publish_date, window_start,
    avg_engagement, avg_likes, avg_views, avg_comments, video_count""",
)
