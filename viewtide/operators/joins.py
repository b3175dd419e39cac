"""Joins that choose a strategy from measured table sizes and salt hot keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from viewtide.functions.columns import ColumnOrName
from viewtide.functions.metrics import total
from viewtide.session import limit, checkpoint_rows

MAX_SALTS = 4_096
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000

_BYTES_PER_VALUE = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether ``df`` is small enough to broadcast; always False with complex columns."""
    if any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in df.schema):
        return False
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols),
        F.lit(_BYTES_PER_VALUE * len(df.columns)),
    )
    return df.agg(total(row_bytes)).first()[0] <= limit(
        df.sparkSession, "broadcastBytes"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: ColumnOrName,
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup`` with few rows per key.

    Use a broadcast join if the lookup is small enough, and a salted join otherwise. The lookup is
    evaluated twice, so checkpoint it if it is expensive to compute. A salted join also reads ``df``
    twice; set ``costly`` to checkpoint it first.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(
        checkpoint_rows(df) if costly else df, lookup, key, spread_by, how
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys (including null) across tasks.

    The salt is derived from the hash of ``spread_by``, which should vary within a key. Lookup rows
    are replicated only for hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    rows_per_salt = limit(df.sparkSession, "rowsPerSalt")
    hot_keys = (
        df.groupBy(F.col(key).alias("_hot_key"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_hot_key")
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))

    def with_salt_counts(side: DataFrame) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )

    salted = with_salt_counts(df).select(
        *df.columns, F.pmod(F.hash(spread_by), num_salts).alias("_salt")
    )
    replicated = with_salt_counts(lookup).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows of ``df`` that match ``keys_df`` on its columns, plus a few false positives.

    ``df`` is neither shuffled nor sorted. Each key's hash sets three bits in one slot of a Bloom
    filter small enough to broadcast. The false positive rate rises as the filter fills.
    """
    num_slots = max(
        1, limit(df.sparkSession, "broadcastBytes") // (2 * _BYTES_PER_VALUE)
    )
    digest = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, pos) for pos in positions)
    )
    slot = F.shiftrightunsigned(digest, 18) % num_slots
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(mask).alias("_bits")
    )
    conditions = [slot == F.col("_slot"), mask.bitwiseAND(F.col("_bits")) == mask]
    return df.join(F.broadcast(bloom_filter), conditions, "left_semi")


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup``."""
    lookup_keys = lookup.select(key).distinct().withColumn(flag_col, F.lit(True))
    return df.join(lookup_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
