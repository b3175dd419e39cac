"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ``monotonically_increasing_id`` starts each partition's IDs at a multiple of this value.
IDS_PER_PARTITION = 1 << 33


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_present(*cols: ColumnOrName) -> Column:
    """Return true where all of the columns are non-null."""
    return all_true(column(col).isNotNull() for col in cols)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into every filter condition that references
    it. Spark cannot push those filters below a generator, so a single-row explode acts as a barrier.
    """
    return F.explode(F.array(expr))
