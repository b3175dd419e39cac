"""DuckDB reference queries for the search jobs."""

from viewtide import defaults
from viewtide.functions.fragments_sql import instant, mean, read_time, tokens, total
from viewtide.plans.snapshots_sql import LATEST_ARRIVALS

_TERMS = (
    f"SELECT term_id, list_distinct({tokens('phrase')}) AS wanted FROM search_terms"
)

_ENTITIES = """
SELECT 'video' AS entity_kind, video_id AS entity_id, title FROM videos
UNION ALL SELECT 'channel', channel_id, title FROM channels
"""

ANALYZE_TITLES = f"""
SELECT video_id, generate_subscripts(words, 1)::INT AS token_no, unnest(words) AS token
FROM (SELECT video_id, {tokens('title')} AS words FROM videos)
"""

SEARCH_TITLES = f"""
SELECT term_id, entity_kind, entity_id, len(list_intersect(wanted, words))::INT AS matched_tokens,
    list_has_all(words, wanted) AS all_matched
FROM (SELECT *, {tokens('title')} AS words FROM ({_ENTITIES}))
JOIN ({_TERMS}) ON list_has_any(words, wanted)
"""

SEARCH_KEYWORD = f"""
SELECT term_id, entity_kind, entity_id, title
FROM ({_ENTITIES}) JOIN search_terms ON title = phrase WHERE length(title) <= 256
"""

SEARCH_RANKED = f"""
WITH corpus AS (SELECT video_id, {tokens('title')} AS words FROM videos WHERE len(words) > 0),
postings AS (
    SELECT video_id, token, size, count(*) AS f, count(*) OVER (PARTITION BY token) AS d
    FROM (SELECT video_id, len(words) AS size, unnest(words) AS token FROM corpus)
    GROUP BY video_id, token, size
), scores AS (
    SELECT term_id, video_id, sum(
        ln(1 + ((SELECT count(*) FROM corpus) - d + 0.5) / (d + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM corpus)))) AS score
    FROM postings JOIN (SELECT term_id, unnest(wanted) AS token FROM ({_TERMS})) USING (token)
    GROUP BY term_id, video_id
)
SELECT term_id, video_id,
    row_number() OVER (PARTITION BY term_id ORDER BY round(score, 6) DESC, video_id)::INT
        AS rank_no,
    score
FROM scores QUALIFY rank_no <= 10
"""

DISCOVER_VIDEOS = f"""
SELECT term_id, video_id,
    row_number() OVER (PARTITION BY term_id ORDER BY published DESC, video_id)::INT AS rank_no,
    title, published AS published_at
FROM (
    SELECT video_id, title, {tokens('title')} AS words, {read_time('published_at')} AS published
    FROM ({LATEST_ARRIVALS})
)
JOIN ({_TERMS}) ON list_has_any(words, wanted)
WHERE published
    BETWEEN {instant(defaults.FEED_NOW)} - INTERVAL 24 HOURS AND {instant(defaults.FEED_NOW)}
QUALIFY rank_no <= 50
"""

SEARCH_TERM_PERFORMANCE = f"""
WITH tracked AS (
    SELECT video_id, count(*) AS polls,
        max(views) FILTER (views > 0) - min(views) FILTER (views > 0) AS gain
    FROM (SELECT video_id, statistics.view_count AS views FROM snapshots) GROUP BY video_id
), matches AS (
    SELECT term_id, video_id, polls, gain, count(*) OVER (PARTITION BY video_id) AS terms
    FROM (SELECT video_id, {tokens('title')} AS words FROM ({LATEST_ARRIVALS}))
    JOIN tracked USING (video_id) JOIN ({_TERMS}) ON list_has_any(words, wanted)
)
SELECT term_id, count(video_id) AS matched_videos, count(*) FILTER (terms = 1) AS exclusive_videos,
    {total('polls')} AS data_points, {total('gain')} AS views_gained
FROM search_terms LEFT JOIN matches USING (term_id) GROUP BY term_id
"""

SEARCH_TERM_TRENDS = f"""
SELECT term_id, window_start, count(*) AS entries,
    sum(e.views_per_hour) FILTER (NOT isnan(e.views_per_hour)) AS views_per_hour,
    {mean('e.engagement_rate')} AS engagement_rate
FROM (SELECT *, {tokens('title')} AS words FROM video_analytics WHERE window_start IS NOT NULL) e
JOIN ({_TERMS}) ON list_has_any(words, wanted)
GROUP BY term_id, window_start
"""
