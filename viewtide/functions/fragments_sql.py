"""DuckDB SQL fragments shared by the ``*_sql`` modules. The connection's time zone must be UTC."""

ENGAGEMENT_RATIO = """CASE WHEN statistics.view_count > 0
    THEN (statistics.like_count::HUGEINT + statistics.comment_count) / statistics.view_count
    ELSE 0.0 END"""

CATEGORY = "coalesce(nullif(category_id, ''), 'unknown')"

TAGS = "list_distinct([lower(trim(t, ' ')) FOR t IN tags IF trim(t, ' ') <> ''])"


def instant(text: str) -> str:
    """Build a TIMESTAMPTZ literal from a job option."""
    return f"TIMESTAMPTZ '{text}'"


def read_time(text: str) -> str:
    """Parse a UTC timestamp string, returning null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN try_cast({text} AS TIMESTAMP) AT TIME ZONE 'UTC' END"""


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as an ISO 8601 UTC string with second precision."""
    return f"strftime({timestamp} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')"


def normalize_timestamp_string(text: str) -> str:
    """Convert a valid timestamp string to canonical format, leaving other strings unchanged."""
    return f"coalesce({format_timestamp(f'({read_time(text)})')}, {text})"


def parse_count(text: str) -> str:
    """Parse a digits-only string as a BIGINT."""
    return rf"CASE WHEN regexp_full_match({text}, '\d+') THEN try_cast({text} AS BIGINT) END"


def parse_integer(text: str) -> str:
    """Parse an integer string as a BIGINT, allowing a sign and surrounding spaces."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *')
        THEN try_cast({text} AS BIGINT) END"""


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a DOUBLE, allowing surrounding spaces."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast({text} AS DOUBLE) END"""


def tokens(text: str) -> str:
    """Split text into lowercase tokens with accents removed."""
    normalized = f"translate(strip_accents(lower({text})), 'đøł', 'dol')"
    normalized = f"replace(replace({normalized}, 'ß', 'ss'), 'æ', 'ae')"
    return rf"regexp_extract_all({normalized}, '[\p{{L}}\p{{Nd}}]+')"


def parse_json_object(text: str) -> str:
    """Parse a string as JSON, returning null unless it is a single object."""
    parsed = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def extract_json_counter(document: str, path: str) -> str:
    """Extract a JSON field, returning null unless it is an integer that fits in a BIGINT."""
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '$.{path}' AS BIGINT) END"""


def mean(metric: str) -> str:
    """Average a metric, ignoring NaN values."""
    return f"avg({metric}) FILTER (NOT isnan({metric}))"


def total(counter: str) -> str:
    """Sum a counter, returning 0 if there are no non-null values."""
    return f"coalesce(sum({counter}), 0)::BIGINT"
