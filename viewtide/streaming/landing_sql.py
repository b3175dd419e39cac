"""DuckDB SQL equivalent of the landed snapshots, excluding their ids, which are arbitrary."""

from viewtide.functions.fragments_sql import extract_json_counter, read_time
from viewtide.plans.messages_sql import MESSAGES
from viewtide.schemas import STATISTICS


def _extract_strings(*fields: str) -> str:
    return ", ".join(f"doc ->> '{field}' AS {field}" for field in fields)


def _if_json_type(field: str, json_type: str, expr: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = '{json_type}' THEN {expr} END"


def _extract_boolean(field: str) -> str:
    return (
        _if_json_type(field, "BOOLEAN", f"(doc ->> '{field}') = 'true'")
        + f" AS {field}"
    )


def _json_array_length(field: str) -> str:
    return _if_json_type(field, "ARRAY", f"json_array_length(doc, '$.{field}')::INT")


_COUNTERS = ", ".join(
    f"{extract_json_counter('doc', f'statistics.{n}')} AS {n}" for n in STATISTICS.names
)

LANDED_WITHOUT_IDS = f"""
SELECT shard_no, record_offset, appended_at AS received_at,
    {_extract_strings("video_id", "title", "description", "url")},
    doc ->> '$.channel_info.id' AS channel_id, doc ->> '$.channel_info.title' AS channel_title,
    {extract_json_counter("doc", "channel_info.subscriber_count")} AS subscriber_count,
    {extract_json_counter("doc", "channel_info.video_count")} AS channel_video_count,
    {extract_json_counter("doc", "channel_info.view_count")} AS channel_view_count,
    {_extract_strings("published_at")},
    {_if_json_type("thumbnails", "OBJECT", "len(json_keys(doc, '$.thumbnails'))::INT")}
        AS thumbnail_count,
    {_extract_strings("category_id")}, {_json_array_length("tags")} AS tag_count,
    {extract_json_counter("doc", "duration_seconds")} AS duration_seconds,
    {_extract_strings("dimension", "definition", "caption")}, {_extract_boolean("licensed_content")},
    {_extract_strings("projection", "privacy_status", "license")}, {_extract_boolean("embeddable")},
    {_json_array_length("topic_categories")} AS topic_category_count, {_COUNTERS},
    {read_time("(doc ->> 'timestamp')")} AS polled_at
FROM ({MESSAGES}) WHERE topic = 'stats_for_processing' AND doc IS NOT NULL
"""
