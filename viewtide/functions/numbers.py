"""Strict parsers for numeric strings. Each returns null on invalid input instead of raising."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, column

_DURATION = (
    r"\AP(?!\z)(?:(\d+)W)?(?:(\d+)D)?"
    r"(?:T(?!\z)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?\z"
)
# Seconds per week, day, hour, minute and second, in the order of the capture groups above.
_UNIT_SECONDS = (604_800, 86_400, 3_600, 60, 1)


def read_count(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint."""
    text = column(text)
    return F.when(text.rlike(r"\A\d+\z"), text.try_cast("bigint"))


def read_integer(text: ColumnOrName) -> Column:
    """Parse an integer string as a bigint, allowing a sign and surrounding spaces."""
    text = F.trim(text)
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def read_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string, allowing an exponent and surrounding spaces. ``NaN`` is rejected."""
    text = F.trim(text)
    pattern = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
    return F.when(text.rlike(pattern), text.try_cast("double"))


def read_duration(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 duration as whole seconds. Reject years and months, which vary in length."""
    text = column(text)
    amounts = (
        F.concat(F.lit("0"), F.regexp_extract(text, _DURATION, group)).try_cast(
            "bigint"
        )
        for group in range(1, len(_UNIT_SECONDS) + 1)
    )
    seconds = (
        F.try_multiply(amount, F.lit(unit))
        for amount, unit in zip(amounts, _UNIT_SECONDS)
    )
    return F.when(text.rlike(_DURATION), reduce(F.try_add, seconds))
