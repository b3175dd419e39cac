"""Strict parsing of untrusted JSON payloads.

``from_json`` stops after the first value and returns a struct of nulls for malformed input, so it
cannot distinguish ``{}`` from invalid JSON. This module parses the payload inside a wrapper that
ends with a random sentinel. Payloads cannot predict the sentinel, so it directly follows the first
value only if the payload was exactly one complete value.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from viewtide.functions.columns import ColumnOrName, column
from viewtide.schemas import BOOLEAN, STRING, STRING_ARRAY, uniform_struct, build_struct

_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def utf8_text(payload: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(column(payload).cast("string"))


def is_json(text: ColumnOrName) -> Column:
    """Return true if the string is exactly one complete JSON value of any type, otherwise false."""
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')),
        STRING_ARRAY,
        _STRICT_JSON_OPTIONS,
    )
    return F.get(values, 1).eqNullSafe(_END_SENTINEL)


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON string with ``schema``, returning null unless it is one complete object.

    A field with a type mismatch becomes null without affecting other fields. String fields accept
    any value as its JSON representation. Spark recovers from a syntax error inside a field as it
    does from a type mismatch, so the few records flagged as corrupt are validated a second time.
    """

    def extract_single_object(parsed: Column) -> Column:
        values = parsed[_END_SENTINEL]
        is_valid = parsed["trouble"].isNull() | is_json(text)
        return F.when(
            F.get(values, 1)[_END_SENTINEL] & is_valid,
            values[0].dropFields(_END_SENTINEL),
        )

    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    array_type = ArrayType(build_struct(schema, uniform_struct(BOOLEAN, _END_SENTINEL)))
    wrapper_schema = build_struct(
        uniform_struct(array_type, _END_SENTINEL), trouble=STRING
    )
    # Bind the result to a lambda argument so the JSON is parsed once, however often it is used.
    return F.transform(
        F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
        extract_single_object,
    )[0]
