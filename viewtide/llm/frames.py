"""DataFrame helpers that isolate an operator's intermediate columns from the caller's columns."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, column
from viewtide.operators.joins import fits_broadcast
from viewtide.session import checkpoint_rows

# Composite key that identifies a document even if its id is null or shared by different texts.
DOC_KEY_COLUMNS = ("doc_key", "text_key")

_MAX_ID = 2**63 - 1


def build_doc_keys() -> dict[str, Column]:
    """Build the non-null expressions for ``DOC_KEY_COLUMNS``.

    A null id gets a surrogate key near the top of the bigint range, derived from additional hash
    bits of the text.
    """
    surrogate_key = _MAX_ID - F.shiftrightunsigned(F.xxhash64("text"), 24)
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), surrogate_key)
    return dict(zip(DOC_KEY_COLUMNS, (doc_key, F.hash("text"))))


def project(input_df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Select the given columns, aliasing each to its keyword name."""
    return input_df.select(
        *(column(value).alias(name) for name, value in columns.items())
    )


def wrap_rows(input_df: DataFrame, **extra_columns: ColumnOrName) -> DataFrame:
    """Nest each row in a ``row`` struct and add ``extra_columns``, avoiding name collisions."""
    return project(input_df, row=F.struct("*"), **extra_columns)


def unwrap_rows(wrapped_df: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Restore the original columns from the ``row`` struct and add ``extra_columns``."""
    temp_name = _temp_column_name()
    return _flatten_struct(
        wrapped_df.select("row.*", F.struct(*extra_columns).alias(temp_name)), temp_name
    )


def with_struct_fields(input_df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_name = _temp_column_name()
    return _flatten_struct(input_df.withColumn(temp_name, struct_column), temp_name)


def join_adaptively(
    input_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on nearly unique keys, broadcasting ``lookup_df`` if it is small to avoid a shuffle."""
    lookup_df = checkpoint_rows(lookup_df)
    return input_df.join(
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        list(join_keys),
        how,
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded_df`` on ``DOC_KEY_COLUMNS``."""
    return unwrap_rows(
        join_adaptively(
            wrap_rows(docs, **build_doc_keys()),
            excluded_df.select(*DOC_KEY_COLUMNS),
            DOC_KEY_COLUMNS,
            "left_anti",
        )
    )


def with_random_keys(
    input_df: DataFrame, key: ColumnOrName, seed: int
) -> tuple[DataFrame, int]:
    """Return the wrapped rows, each with a unique random 64-bit ``draw``, and the row count.

    ``draw`` is a seeded hash of ``key``. If there are duplicates, generated row ids are hashed
    instead, and the result is checkpointed to shared storage so that the ids stay stable.
    """
    keyed_df = wrap_rows(input_df, draw=F.xxhash64(F.lit(seed), key))
    row_count, distinct_count = keyed_df.agg(
        F.count("*"), F.count_distinct("draw")
    ).first()
    if distinct_count < row_count:
        keyed_df = checkpoint_rows(
            wrap_rows(
                input_df, draw=F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
            )
        )
    return keyed_df, row_count


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(input_df: DataFrame, struct_name: str) -> DataFrame:
    fields = input_df.schema[struct_name].dataType.names
    return input_df.withColumns(
        {field: F.col(struct_name)[field] for field in fields}
    ).drop(struct_name)
