"""DuckDB reference queries for two of the corpus jobs. They compare words instead of hashes."""

from viewtide.llm.repetition import LINE_LIMIT, NGRAM_LIMITS

_WORD = r"'[^\x20\x09-\x0D]+'"
_LENGTHS = sorted({3, *NGRAM_LIMITS})

_TEXTS = f"""
SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words FROM documents
"""
_WORDS = "SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts"


def _word_windows_sql(length: int) -> str:
    return f"""
    SELECT doc_id, place AS start, {length} AS size, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {length}
    """


_COVERED_CHARS = ", ".join(
    f"sum(length(word)) FILTER (size = {n}) AS chars_{n}" for n in _LENGTHS
)
_SHARES = ", ".join(
    f"coalesce(chars_{n}, 0) / greatest(word_chars, 1) AS dup_{n}gram_share"
    for n in _LENGTHS
)
_NGRAM_RULES = ", ".join(
    f"CASE WHEN dup_{n}gram_share > {threshold} THEN 'dup_{n}grams' END"
    for n, threshold in NGRAM_LIMITS.items()
)

MEASURE_REPETITION = f"""
WITH texts AS ({_TEXTS}), words AS ({_WORDS}),
repeated AS (
    FROM ({" UNION ALL ".join(f"({_word_windows_sql(n)})" for n in _LENGTHS)})
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
coverage AS (
    SELECT doc_id, count(*) FILTER (size = 3) AS repeat_words, {_COVERED_CHARS}
    FROM (SELECT DISTINCT doc_id, size, start + unnest(range(size)) AS place FROM repeated)
    JOIN words USING (doc_id, place)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, sum(copies - 1) AS dup_lines, sum((copies - 1) * chars) AS line_chars
    FROM (
        SELECT doc_id, count(*) AS copies,
            length(line) - length(regexp_replace(line, {_WORD}, '', 'g')) AS chars
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
        GROUP BY doc_id, line
    )
    WHERE chars > 0 GROUP BY doc_id
),
measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(dup_lines, 0)::BIGINT AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words,
        coalesce(line_chars, 0) / greatest(word_chars, 1) AS dup_line_share, {_SHARES},
        concat_ws(',',
            CASE WHEN n_words < 50 THEN 'min_words' END,
            CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeat_words' END,
            CASE WHEN dup_line_share > {LINE_LIMIT} THEN 'dup_lines' END,
            {_NGRAM_RULES}) AS failed_rules
    FROM texts LEFT JOIN coverage USING (doc_id) LEFT JOIN lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept,
    COLUMNS('_share$'), failed_rules
FROM measures
"""

CUT_REPEATED_PASSAGES = f"""
WITH texts AS ({_TEXTS}), words AS ({_WORDS}),
later AS (
    FROM ({_word_windows_sql(20)}) QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words
    ANTI JOIN (SELECT doc_id, start + unnest(range(size)) AS place FROM later) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
