"""Near-duplicate detection with SimHash, using vantage-point trees to find all close pairs.

A tree built from a sample partitions the distinct fingerprints into shards by Hamming distance.
Each fingerprint is assigned to one home shard (as a resident) and replicated (as a visitor) to
shards whose boundary is within its search radius. Within a shard, a second tree prunes candidates
in the same way, and the remaining leaves are compared by exact Hamming distance.

The triangle inequality prunes little at a radius of 3 bits out of 64. However, two fingerprints
that close differ by at most 1 bit in either their lower or their upper half. Two sets of trees, each
measuring distance on one half, therefore find the same pairs with far fewer leaf visits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName
from viewtide.llm import vantage
from viewtide.llm.frames import (
    DOC_KEY_COLUMNS,
    join_adaptively,
    wrap_rows,
    build_doc_keys,
    project,
    unwrap_rows,
    exclude_documents,
)
from viewtide.llm.vantage import VantagePointTree
from viewtide.llm.words import as_bytes, map_texts
from viewtide.operators.components import connected_components
from viewtide.operators.joins import lookup_join
from viewtide.session import checkpoint_rows

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
MAX_DISTANCE = 3
SHARD_ROWS = 500_000

_HALF_MASKS = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_LEAF_SIZE = 128
_BLOCK_ROWS = 200_000
_SHINGLES_PER_BATCH = 50_000
_PAIRS_PER_BATCH = 500_000


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half of the shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and hashed with XXH64.
    A shorter text forms a single shingle, and a text without words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in as_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, compute_fingerprints, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return one ``(doc_id, fingerprint, component_id)`` row for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts without words are
    grouped like any others. Duplicate rows are preserved. A row with a null id is connected as
    usual, and its ``component_id`` is null only if every id in its group is null.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, shard_rows)
    component_id = F.coalesce("first_id", "doc_id").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group of ``find_near_duplicate_groups``.

    Null ids sort last. Ties between rows with the same id and text are broken by a full-row hash.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, shard_rows)
    grouped = checkpoint_rows(grouped.filter(F.col("first_doc").isNotNull()))
    is_first = (F.col("doc_key") == F.col("first_doc")) & (
        F.col("text_key") == F.col("first_text")
    )
    keys_to_drop = grouped.filter(~is_first).select(*DOC_KEY_COLUMNS)
    duplicate_keys = (
        grouped.filter(is_first)
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
    )
    duplicate_keys = duplicate_keys.drop("count")
    if duplicate_keys.isEmpty():
        return exclude_documents(docs, keys_to_drop)
    return exclude_documents(docs, keys_to_drop.union(duplicate_keys)).union(
        _deduplicate_by_doc_key(docs, duplicate_keys)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints into near-duplicate components.

    Every close pair is found, but each task reduces its pairs to a spanning forest, so the edge
    count of a dense group is linear in its size. A shard has at most about ``shard_rows`` residents.
    """
    points = fingerprints.select("fingerprint")
    sample, fanout = vantage.sample_for_sharding(
        points, "fingerprint", points.count(), shard_rows, 8
    )
    build_tree = partial(
        _build_tree,
        _to_unsigned_fingerprints(sample),
        leaf_size=vantage.SAMPLE_PER_LEAF,
        fan=fanout,
    )
    routing_trees = [build_tree(half) for half in range(len(_HALF_MASKS))]
    routed = points.withColumn("salt", F.hash("fingerprint")).mapInArrow(
        partial(
            _route_fingerprints,
            maps=routing_trees,
            reach=max_distance // len(_HALF_MASKS),
        ),
        "shard int, half int, visitor boolean, fingerprint bigint",
    )
    num_shards = sum(len(tree.leaves) for tree in routing_trees)
    search_fn = partial(_find_shard_edges, max_distance=max_distance)
    return vantage.search_shards(
        routed, num_shards, search_fn, _BLOCK_ROWS, "a bigint, b bigint"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return each document's fingerprint and its group's first document (null for singletons)."""
    fingerprint = simhash("text", shingle_words)
    doc_fingerprints = checkpoint_rows(
        project(docs, doc_id="doc_id", fingerprint=fingerprint, **build_doc_keys())
    )
    distinct_fingerprints = checkpoint_rows(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, shard_rows)
    )
    members = checkpoint_rows(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter((F.col("copies") > 1) | F.col("component").isNotNull())
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    first_docs = members.groupBy("component").agg(F.min("first").alias("first"))
    first_docs = first_docs.select("component", "first.*")
    first_docs = checkpoint_rows(
        first_docs.toDF("component", "first_doc", "first_text", "first_id")
    )
    members = members.select("fingerprint", "component")
    first_doc_lookup = checkpoint_rows(
        lookup_join(members, first_docs, "component", "fingerprint").drop("component")
    )
    return lookup_join(
        doc_fingerprints, first_doc_lookup, "fingerprint", "doc_key", "left"
    )


def _deduplicate_by_doc_key(docs: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return one row per ``DOC_KEY_COLUMNS`` key in ``duplicate_keys``, using partial aggregation."""
    rows = join_adaptively(
        wrap_rows(docs, **build_doc_keys()),
        duplicate_keys,
        DOC_KEY_COLUMNS,
        "left_semi",
    )
    selected_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    return unwrap_rows(rows.groupBy(*DOC_KEY_COLUMNS).agg(selected_row.alias("row")))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _to_unsigned_fingerprints(rows: pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _build_tree(
    points: np.ndarray, half: int, leaf_size: int, fan: int = 1
) -> VantagePointTree:
    def hamming_distance(others: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.bitwise_count((others ^ point) & _HALF_MASKS[half])

    return VantagePointTree(points, hamming_distance, leaf_size, fan)


def _route_fingerprints(
    batches: Iterator[pa.RecordBatch], maps: list[VantagePointTree], reach: int
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its home shard and to higher-numbered shards within ``reach``.

    Lower-numbered shards are skipped because their nearby fingerprints are routed to its shard.
    """
    for block in vantage.rebatch(batches, _BLOCK_ROWS):
        points = _to_unsigned_fingerprints(block)
        shard_offset = 0
        for half, tree in enumerate(maps):
            home_leaves = tree.homes(points, block["salt"].to_numpy())
            for leaf, rows in tree.walk(points, np.full(len(points), reach)):
                rows = rows[home_leaves[rows] <= leaf]
                yield pa.record_batch(
                    {
                        "shard": np.full(len(rows), shard_offset + leaf, np.int32),
                        "half": np.full(len(rows), half, np.int32),
                        "visitor": home_leaves[rows] != leaf,
                        "fingerprint": points[rows].view(np.int64),
                    }
                )
            shard_offset += len(tree.leaves)


def _find_shard_edges(
    residents: pa.Table, visitors: Iterator[pa.Table], max_distance: int
) -> Iterator[pa.RecordBatch]:
    points = _to_unsigned_fingerprints(residents)
    tree = _build_tree(points, residents["half"][0].as_py(), _LEAF_SIZE)
    for queries in map(_to_unsigned_fingerprints, chain([residents], visitors)):
        nodes, node_idx = np.unique(
            np.concatenate([points, queries]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for point_rows, query_rows in _iter_close_pairs(
            tree, points, queries, max_distance
        ):
            roots = _union_components(
                roots, node_idx[point_rows], node_idx[len(points) + query_rows]
            )
        nodes = nodes.view(np.int64)
        has_parent = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _iter_close_pairs(
    tree: VantagePointTree, points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the (point, query) index pairs within ``max_distance``, in batches of bounded size."""
    pairs = []
    num_pairs = 0
    step = _PAIRS_PER_BATCH // _LEAF_SIZE
    for leaf, query_rows in tree.walk(
        queries, np.full(len(queries), max_distance // len(_HALF_MASKS))
    ):
        members = tree.leaves[leaf]
        for start in range(0, len(query_rows), step):
            rows = query_rows[start : start + step]
            is_close = (
                np.bitwise_count(points[members, None] ^ queries[rows]) <= max_distance
            )
            member_idx, row_idx = np.divmod(np.flatnonzero(is_close), len(rows))
            pairs.append(np.stack([members[member_idx], rows[row_idx]]))
            num_pairs += len(row_idx)
            if num_pairs >= _PAIRS_PER_BATCH:
                yield np.hstack(pairs)
                pairs, num_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply vectorized union-find to the edges ``(a[i], b[i])`` and return each node's root."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
