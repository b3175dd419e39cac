"""DuckDB reference queries for the network jobs.

They enumerate all pairs, so they are only suitable for small tables.
"""

from viewtide.functions.fragments_sql import TAGS

_VIDEO_TAGS = (
    f"SELECT video_id, channel_info.id AS channel_id, unnest({TAGS}) AS tag FROM videos"
)

CHANNEL_COMMUNITIES = f"""
WITH RECURSIVE rare AS (
    FROM (SELECT DISTINCT tag, channel_id FROM ({_VIDEO_TAGS}) WHERE channel_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY tag) IN (2, 3)
), reached(channel_id, origin) AS (
    SELECT channel_info.id, channel_info.id FROM videos WHERE channel_info.id IS NOT NULL
    UNION
    SELECT b.channel_id, origin FROM reached JOIN rare a USING (channel_id) JOIN rare b USING (tag)
    WHERE origin < b.channel_id
)
SELECT channel_id, min(origin) AS community_id,
    count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM reached GROUP BY channel_id
"""

TAG_INFLUENCE = f"""
WITH RECURSIVE uses AS ({_VIDEO_TAGS}), links AS (
    SELECT a.tag AS giver, b.tag AS tag, count(*) / sum(count(*)) OVER (PARTITION BY a.tag) AS share
    FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag <> b.tag GROUP BY a.tag, b.tag
), nodes AS (
    SELECT tag, count(giver) AS neighbors, count(*) OVER () AS size
    FROM (SELECT DISTINCT tag FROM uses) LEFT JOIN links USING (tag) GROUP BY tag
), scores(step, tag, neighbors, size, score) AS (
    SELECT 0, tag, neighbors, size, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, tag, neighbors, size, 0.15 / size + 0.85 * (
        sum(if(neighbors = 0, score, 0)) OVER () / size + coalesce(received, 0))
    FROM scores LEFT JOIN (
        SELECT links.tag, sum(score * share) AS received
        FROM links JOIN scores ON scores.tag = giver GROUP BY links.tag
    ) USING (tag)
    WHERE step < 20
)
SELECT tag, neighbors, score FROM scores WHERE step = 20
"""
