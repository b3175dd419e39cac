"""Sample a corpus to match target marginal distributions, such as source and language.

Documents with the same values in all margin columns form a *cell*, and token counts are aggregated
per cell. Iterative proportional fitting (raking) then rescales the cell weights one margin at a
time until the expected token count of every *level* (one value of one margin) meets its target.
Weights are capped at 1 and used as sampling probabilities, so no document is oversampled. Each
document is then sampled independently.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.frames import wrap_rows, unwrap_rows
from viewtide.operators.joins import fits_broadcast, lookup_join
from viewtide.session import checkpoint_rows, materialize_parquet

logger = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")
# Margins without explicit targets are smoothed: level shares are proportional to tokens ** EXPONENT.
EXPONENT = 0.7
# The rarest levels, up to this cumulative token share, are upweighted no more than the next level.
# Otherwise a level with a single outlier document would shrink the budget of the whole corpus.
RARE_SHARE = 0.01
# The default budget samples this fraction of the level with the fewest tokens relative to its target.
HEADROOM = 0.8
# Raking converges when the total absolute error across levels is within this fraction of the budget.
TOLERANCE = 1e-5

_MIN_IMPROVEMENT = 0.002
_MAX_WEIGHT = 1e100

Targets = Mapping[str, Mapping[object, float]]


def mix_to_targets(
    docs: DataFrame,
    targets: Targets | None = None,
    budget: float | None = None,
    margins: Sequence[str] = MARGINS,
    key: Sequence[str] = ("doc_id",),
    exponent: float = EXPONENT,
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``selected`` flag to each document.

    ``docs`` must contain ``n_tokens`` and the ``margins`` columns. ``targets`` assigns weights to
    the levels of some margins, e.g. ``{"lang": {"en": 3, "de": 1}}``. Unlisted levels of those
    margins get zero weight, and levels absent from the corpus are ignored. ``budget`` is the
    expected number of selected tokens. If the targets are infeasible, raking stops once it no
    longer improves and logs the residual error.

    Null is treated as a regular level, and null or negative ``n_tokens`` count as 0. Rows with the
    same ``key`` get the same random number, so duplicate rows are selected together.
    """
    if unknown_margins := set(targets or ()) - set(margins):
        raise ValueError(
            f"there are targets for what is no margin: {sorted(unknown_margins)}"
        )
    names = [f"level_{i}" for i in range(len(margins))]
    level_columns = {
        name: _level_key(i, F.col(margins[i])) for i, name in enumerate(names)
    }
    tokens = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    rows = wrap_rows(
        docs,
        tokens=tokens,
        draw=F.xxhash64(F.lit(seed), F.lit("mix"), *key),
        **level_columns,
    )
    rows = rows.withColumn("cell", F.to_json(F.array(*names)))

    cells = checkpoint_rows(
        rows.groupBy("cell", *names).agg(F.sum("tokens").alias("tokens"))
    )
    token_targets = checkpoint_rows(
        _compute_token_targets(
            cells, names, [(targets or {}).get(m) for m in margins], exponent, budget
        )
    )
    rake = _rake_in_memory if fits_broadcast(cells) else _rake_by_joins
    with_probability = lookup_join(
        rows, rake(cells, names, token_targets), "cell", spread_by="draw"
    )
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    return unwrap_rows(
        with_probability,
        "probability",
        (uniform < F.col("probability")).alias("selected"),
    )


def mixture_report(
    mixed_docs: DataFrame, margins: Sequence[str] = MARGINS
) -> DataFrame:
    """Return available, expected and selected token counts per ``margin`` and ``level``."""
    level_structs = (
        F.struct(
            F.lit(margin).alias("margin"), F.col(margin).cast("string").alias("level")
        )
        for margin in margins
    )
    tokens = F.greatest("n_tokens", F.lit(0))
    return (
        mixed_docs.select(
            F.inline(F.array(*level_structs)), "n_tokens", "probability", "selected"
        )
        .groupBy("margin", "level")
        .agg(
            F.sum(tokens).alias("available_tokens"),
            F.sum(tokens * F.col("probability")).alias("expected_tokens"),
            F.sum(tokens * F.col("selected").cast("int")).alias("selected_tokens"),
        )
    )


def _level_key(margin_index: int, value: Column) -> Column:
    """Build a level key that is unique across all margins, including for null values."""
    return F.concat_ws("=", F.lit(str(margin_index)), value.cast("string"))


def _compute_token_targets(
    cells: DataFrame,
    names: Sequence[str],
    target_weights: Sequence[Mapping[object, float] | None],
    exponent: float,
    budget: float | None,
) -> DataFrame:
    """Return the target token count (``goal``) for each ``level``."""
    weight = F.when(F.col("tokens") == 0, 0.0)
    for margin_index, weights in enumerate(target_weights):
        if weights:
            if min(weights.values()) < 0:
                raise ValueError("a target weight cannot be negative")
            keys = F.array(
                *(_level_key(margin_index, F.lit(value)) for value in weights)
            )
            weight_map = F.map_from_arrays(
                keys, F.lit([float(w) for w in weights.values()])
            )
            explicit_weight = F.coalesce(
                F.try_element_at(weight_map, "level"), F.lit(0.0)
            )
            weight = weight.when(F.col("margin") == margin_index, explicit_weight)
    levels = checkpoint_rows(
        cells.select(F.posexplode(F.array(*names)).alias("margin", "level"), "tokens")
        .groupBy("margin", "level")
        .agg(F.sum("tokens").alias("tokens"))
    )
    smoothed_weight = F.col("tokens") * F.pow(
        F.greatest("tokens", "least_common"), exponent - 1
    )
    levels = levels.join(
        F.broadcast(_find_smallest_common_level(levels)), "margin", "left"
    )
    levels = levels.withColumn("weight", weight.otherwise(smoothed_weight))
    totals = levels.groupBy("margin").agg(
        F.sum("weight").alias("total"),
        F.min(F.try_divide("tokens", "weight")).alias("scarcest"),
    )
    totals = sorted(totals.collect())
    if budget is None:
        budget = HEADROOM * min(
            (row.total * (row.scarcest or 0) for row in totals), default=0
        )
    scales = [budget / row.total if row.total else 0.0 for row in totals]
    scale = F.get(F.lit(scales).cast("array<double>"), "margin")
    return levels.select("level", (F.col("weight") * scale).alias("goal"))


def _find_smallest_common_level(levels: DataFrame) -> DataFrame:
    """Return the token count of each margin's smallest level outside the ``RARE_SHARE`` tail.

    Levels are bucketed by log2 of their size, so each window partition has at most 64 rows.
    """
    size_buckets = (
        levels.filter(F.col("tokens") > 0)
        .groupBy("margin", F.floor(F.log2("tokens")))
        .agg(F.min("tokens").alias("least"), F.sum("tokens").alias("tokens"))
    )
    window = Window.partitionBy("margin")
    cumulative_share = F.sum("tokens").over(window.orderBy("least")) / F.sum(
        "tokens"
    ).over(window)
    return (
        size_buckets.withColumn("share_so_far", cumulative_share)
        .filter(F.col("share_so_far") > RARE_SHARE)
        .groupBy("margin")
        .agg(F.min("least").alias("least_common"))
    )


def _iterate_until_converged(
    run_iteration: Callable[[], float], total_target: float
) -> None:
    """Call ``run_iteration`` until its returned error, in tokens, is within tolerance or plateaus."""
    previous_error, error = np.inf, run_iteration()
    while TOLERANCE * total_target < error < (1 - _MIN_IMPROVEMENT) * previous_error:
        previous_error, error = error, run_iteration()
    if error > 100 * TOLERANCE * total_target > 0:
        logger.warning(
            "the corpus cannot meet the targets: off by %.1f%%",
            100 * error / total_target,
        )


def _rake_in_memory(
    cells: DataFrame, names: Sequence[str], goals: DataFrame
) -> DataFrame:
    """Compute each cell's ``probability`` on the driver. ``cells`` must be small enough to collect."""
    cell_table = cells.toArrow().sort_by("cell")
    levels = goals.toArrow().sort_by("level")
    tokens = cell_table["tokens"].to_numpy()
    token_targets = levels["goal"].to_numpy()
    margins = [
        pc.index_in(cell_table[name], levels["level"]).to_numpy() for name in names
    ]
    margins = [
        np.unique(level_indices, return_inverse=True) for level_indices in margins
    ]
    weights = np.ones(len(cell_table))

    def run_iteration() -> float:
        error = 0.0
        for margin_levels, level_indices in margins:
            expected = np.bincount(
                level_indices, tokens * np.minimum(weights, 1), len(margin_levels)
            )
            error += np.abs(expected - token_targets[margin_levels]).sum()
            factors = token_targets[margin_levels] / np.where(
                expected > 0, expected, np.inf
            )
            np.minimum(weights * factors[level_indices], _MAX_WEIGHT, out=weights)
        return error

    _iterate_until_converged(run_iteration, token_targets.sum())
    probabilities = pa.table(
        {"cell": cell_table["cell"], "probability": np.minimum(weights, 1)}
    )
    return cells.sparkSession.createDataFrame(probabilities)


def _rake_by_joins(
    cells: DataFrame, names: Sequence[str], goals: DataFrame
) -> DataFrame:
    """Compute each cell's ``probability`` with distributed joins.

    Scales to any number of cells, e.g. when every website is a separate source.
    """
    cells = cells.withColumn("weight", F.lit(1.0))
    probability = F.least("weight", F.lit(1.0))

    def run_iteration() -> float:
        nonlocal cells
        error = 0.0
        for name in names:
            level_totals = cells.groupBy(name).agg(
                F.sum(F.col("tokens") * probability).alias("expected")
            )
            level_totals = checkpoint_rows(
                level_totals.join(goals.withColumnRenamed("level", name), name)
            )
            error += (
                level_totals.agg(
                    F.sum(F.abs(F.col("expected") - F.col("goal")))
                ).first()[0]
                or 0
            )
            factor = F.coalesce(F.try_divide("goal", "expected"), F.lit(0.0))
            scaled = lookup_join(
                cells, level_totals, name, spread_by="cell"
            ).withColumn(
                "weight", F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
            )
            cells = materialize_parquet(scaled.select(*cells.columns))
        return error

    _iterate_until_converged(run_iteration, goals.agg(F.sum("goal")).first()[0] or 0)
    return cells.select("cell", probability.alias("probability"))
