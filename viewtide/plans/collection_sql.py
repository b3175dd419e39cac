"""DuckDB reference queries for the collection jobs."""

from viewtide.functions.fragments_sql import parse_json_object, parse_count


def _count(item: str, api_field: str) -> str:
    return parse_count(f"coalesce({item} ->> '$.statistics.{api_field}', '0')")


def _extract_duration_part(pattern: str) -> str:
    return f"try_cast('0' || regexp_extract(duration_text, '{pattern}', 1) AS BIGINT)::HUGEINT"


PARSED_RESPONSES = f"""
SELECT *, items -> 0 AS item,
       CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) END AS item_count
FROM (SELECT *, ({parse_json_object('body')}) -> '$.items' AS items FROM api_responses)
"""

_VIDEO_RESPONSES = f"""
SELECT *,
    item ->> '$.snippet.title' AS title,
    item ->> '$.snippet.channelId' AS channel_id,
    item ->> '$.snippet.channelTitle' AS channel_title,
    item ->> '$.snippet.publishedAt' AS published_at,
    (title || channel_id || channel_title || published_at) IS NOT NULL AS is_described,
    coalesce(item ->> '$.contentDetails.duration', 'PT0S') AS duration_text,
    CASE WHEN regexp_full_match(duration_text,
            'P([0-9]+W)?([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+([.][0-9]+)?S)?)?')
        AND right(duration_text, 1) NOT IN ('P', 'T')
    THEN try_cast(
        ((({_extract_duration_part('([0-9]+)W')} * 7 + {_extract_duration_part('([0-9]+)D')}) * 24 + {_extract_duration_part('([0-9]+)H')}) * 60
        + {_extract_duration_part('([0-9]+)M')}) * 60 + {_extract_duration_part('([0-9]+)[.0-9]*S')} AS BIGINT)
    END AS duration_seconds
FROM ({PARSED_RESPONSES}) WHERE endpoint = 'videos'
"""

POLLS = f"""
SELECT poll_id, v.resource_id AS video_id, v.fetched_at AS polled_at,
    'https://video.example/watch?v=' || v.resource_id AS url,
    title, channel_id, channel_title, published_at, duration_seconds,
    {_count('v.item', 'viewCount')} AS view_count,
    {_count('v.item', 'likeCount')} AS like_count,
    {_count('v.item', 'commentCount')} AS comment_count,
    {_count('v.item', 'favoriteCount')} AS favorite_count,
    {_count('c.item', 'subscriberCount')} AS subscriber_count,
    {_count('c.item', 'videoCount')} AS channel_video_count,
    {_count('c.item', 'viewCount')} AS channel_view_count,
    CASE WHEN v.item_count IS NULL THEN 'video_call_failed'
         WHEN v.item_count = 0 THEN 'video_not_found'
         WHEN NOT is_described THEN 'missing_field'
         WHEN c.item_count IS NULL THEN 'channel_call_failed'
         WHEN duration_seconds IS NULL THEN 'bad_duration'
         WHEN list_count([view_count, like_count, comment_count, favorite_count, subscriber_count,
                          channel_video_count, channel_view_count]) < 7 THEN 'bad_count'
    END AS reason
FROM (SELECT DISTINCT poll_id FROM api_responses)
LEFT JOIN ({_VIDEO_RESPONSES}) v USING (poll_id)
LEFT JOIN (FROM ({PARSED_RESPONSES}) WHERE endpoint = 'channels') c USING (poll_id)
"""

FAILED_POLLS = f"""
SELECT poll_id, video_id, polled_at AS fetched_at, reason FROM ({POLLS}) WHERE reason IS NOT NULL
"""

NORMALIZE_VIDEO_DETAILS = f"""
SELECT poll_id, resource_id AS video_id,
    coalesce(item ->> '$.snippet.description', '') AS description,
    coalesce(item ->> '$.snippet.categoryId', '') AS category_id,
    coalesce(array_to_string(item ->> '$.snippet.tags[*]', '|'), '') AS tags,
    coalesce(array_to_string(list_sort(json_keys(item, '$.snippet.thumbnails')), '|'), '')
        AS thumbnail_names,
    coalesce(item ->> '$.contentDetails.dimension', '') AS dimension,
    coalesce(item ->> '$.contentDetails.definition', '') AS definition,
    coalesce(item ->> '$.contentDetails.caption', '') AS caption,
    coalesce(item ->> '$.contentDetails.licensedContent', 'false') = 'true' AS licensed_content,
    coalesce(item ->> '$.contentDetails.projection', '') AS projection,
    coalesce(item ->> '$.status.privacyStatus', '') AS privacy_status,
    coalesce(item ->> '$.status.license', '') AS license,
    coalesce(item ->> '$.status.embeddable', 'true') <> 'false' AS embeddable,
    coalesce(array_to_string(item ->> '$.topicDetails.topicCategories[*]', '|'), '')
        AS topic_categories
FROM ({_VIDEO_RESPONSES}) WHERE is_described
"""

DURATION_SECONDS = f"""
SELECT poll_id, duration_text, duration_seconds FROM ({_VIDEO_RESPONSES}) WHERE item_count > 0
"""
