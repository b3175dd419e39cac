"""Connected components by iterative graph contraction.

Each iteration relabels every node with a node it is known to be connected to and drops the
resulting self-loops, until no edges remain. Labels are chosen by hash, which shrinks even a long
chain by a constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected
component analysis"). High-degree nodes take priority, so a star collapses in one iteration even if
its edges span many tasks.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.operators.joins import lookup_join
from viewtide.session import checkpoint_rows, materialize_parquet

# Bounds memory per task: about one million edges at Spark's default Arrow batch size.
BATCHES_AT_ONCE = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node, given undirected ``(a, b)`` edges.

    ``component`` is an arbitrary representative node, shared by all rows of the component.
    """
    links = checkpoint_rows(links.select("a", "b").distinct())
    label_maps = []
    while not label_maps or not links.isEmpty():
        label_maps.append(checkpoint_rows(_choose_labels(links, seed=len(label_maps))))
        links = materialize_parquet(_contract(links, label_maps[-1]))

    labels = label_maps.pop()
    for previous_labels in reversed(label_maps):
        labels = checkpoint_rows(
            _relabel_endpoint(previous_labels, "name", labels, spread_by="node")
        )
    return labels.withColumnRenamed("name", "component")


def _with_ranks(links: DataFrame, seed: int) -> DataFrame:
    """Add ``a_rank`` and ``b_rank``, ordered by descending ``floor(log2(degree))``, then hash."""
    endpoints = links.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = checkpoint_rows(
        endpoints.groupBy("node").count().where(F.col("count") > 1)
    )
    log_degree = F.floor(F.log2(F.coalesce("degree", F.lit(1))))
    for end, other_end in ("ab", "ba"):
        rank = F.shiftrightunsigned(F.xxhash64(F.lit(seed), end), 8) - F.shiftleft(
            log_degree, 56
        )
        links = lookup_join(links, degrees.toDF(end, "degree"), end, other_end, "left")
        links = links.withColumn(f"{end}_rank", rank).drop("degree")
    return links


def _choose_labels(links: DataFrame, seed: int) -> DataFrame:
    """Compute candidate labels within each partition, then keep the lowest-ranked one per node."""

    # Spark serializes nested functions by value, so executors do not need this package installed.
    def propose_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            edges = pd.concat(chunk)
            endpoints = np.concatenate([edges["a"], edges["b"]])
            ranks = pd.Series(
                np.concatenate([edges["a_rank"], edges["b_rank"]]), endpoints
            )
            ranks = ranks[~ranks.index.duplicated()].sort_values()
            nodes = ranks.index
            a, b = np.split(nodes.get_indexer(endpoints), 2)
            roots = np.arange(len(nodes))
            while (roots[a] != roots[b]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[a], roots[b]),
                    np.minimum(roots[a], roots[b]),
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            yield pd.DataFrame(
                {"node": nodes, "name": nodes[roots], "rank": ranks.values[roots]}
            )

    node_type = links.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, name {node_type}, rank bigint"
    candidates = _with_ranks(links, seed).mapInPandas(propose_labels, schema)
    return candidates.groupBy("node").agg(F.min_by("name", "rank").alias("name"))


def _contract(links: DataFrame, names: DataFrame) -> DataFrame:
    relabeled = _relabel_endpoint(
        _relabel_endpoint(links, "a", names, spread_by="b"), "b", names, spread_by="a"
    )
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return relabeled.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel_endpoint(
    df: DataFrame, end: str, names: DataFrame, spread_by: str
) -> DataFrame:
    new_labels = names.select("node", "name").toDF(end, "_new")
    joined = lookup_join(df, new_labels, end, spread_by, "left")
    return joined.withColumn(end, F.coalesce("_new", end)).select(*df.columns)
