"""Timestamp parsing, formatting and UTC arithmetic, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, column

Instant = datetime | str

MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?\z"
_HOURS_TO_FIRST_MONDAY = 96


def as_instant(value: Instant) -> datetime:
    """Convert a job option to a UTC datetime, treating naive values as UTC."""
    instant = datetime.fromisoformat(value) if isinstance(value, str) else value
    return instant.replace(tzinfo=instant.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )


def read_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z]`` as a UTC timestamp, returning null if invalid.

    A plain cast would also accept date-only strings, zone offsets and surrounding whitespace.
    """
    text = column(text)
    utc_text = F.concat(F.rtrim(text, F.lit("Z")), F.lit("Z"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def normalize_time_text(text: ColumnOrName) -> Column:
    """Truncate valid timestamp strings to seconds with a ``Z`` suffix, leaving others unchanged."""
    text = column(text)
    truncated = F.concat(F.substring(text, 1, len("yyyy-MM-ddTHH:mm:ss")), F.lit("Z"))
    return F.when(read_time(text).isNotNull(), truncated).otherwise(text)


def time_text(instant: ColumnOrName) -> Column:
    """Format a timestamp to match the output of ``normalize_time_text``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("Z"))


def period_start(
    instant: ColumnOrName, hours: Column | int = 1, offset_hours: int = 0
) -> Column:
    """Floor a timestamp to a window of ``hours``, aligned to the Unix epoch plus ``offset_hours``."""
    seconds = F.unix_seconds(instant)
    elapsed = F.pmod(
        seconds - offset_hours * SECONDS_PER_HOUR, hours * SECONDS_PER_HOUR
    )
    return F.timestamp_seconds(seconds - elapsed)


def truncate_timestamp(instant: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to its UTC ``hour``, ``day`` or ``week``. Weeks start on Monday."""
    hours_per_unit = {"hour": 1, "day": 24, "week": 168}
    if unit not in hours_per_unit:
        raise ValueError(f"unit must be one of {list(hours_per_unit)}, not {unit!r}")
    return period_start(instant, hours_per_unit[unit], _HOURS_TO_FIRST_MONDAY)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def add_hours(instant: ColumnOrName, hours: Column | int) -> Column:
    """Add ``hours`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + hours * MICROS_PER_HOUR)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole hours from ``start`` to ``end``, using integer division."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_HOUR))
