"""Best-fit packing of documents into training sequences, with source and cluster constraints.

Documents are split into chunks only if they exceed the sequence length (Ding et al., "Fewer
truncations improve language modeling", 2024). They are randomly assigned to pools of a fixed target
size, which also distributes large sources and clusters evenly. Each pool is packed within one task,
placing the chunks with the most conflicts first and otherwise the longest first.

A pool's open bins are sorted by remaining capacity. Each bin has two bitmaps, marking the sources
and the duplicate clusters that have reached their limit in it. For each chunk, bins are scanned
from the tightest fit upward until one has no conflict in either bitmap.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.frames import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    project,
    unwrap_rows,
    with_random_keys,
)
from viewtide.llm.tokens import Tokenizer
from viewtide.session import checkpoint_rows, get_shuffle_partitions

CAPACITY = 2_048
MAX_PER_SOURCE = 1
POOL_ROWS = 4_000

# Each pool's bin ids start at a multiple of this value.
_BINS_PER_POOL = 1 << 32


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    per_source: int = MAX_PER_SOURCE,
    pool_rows: int = POOL_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Pack documents by ``n_tokens`` into bins of ``capacity``, returning one row per chunk.

    Adds ``bin_id``, ``bin_offset`` (offset in the bin), ``token_start`` (offset in the document)
    and ``piece_tokens`` (chunk length). A long document fills whole bins, and its remainder is
    packed like any other document. A bin holds at most ``per_source`` chunks per ``source`` and one
    per ``cluster``.

    Null sources and clusters never conflict. Duplicate rows are each packed. Documents whose
    ``n_tokens`` is null or not positive are dropped. Ties are broken by the hash of ``doc_id``. The
    input is checkpointed to shared storage, so drop text columns first.
    """
    if min(capacity, per_source, pool_rows) < 1:
        raise ValueError("capacity, per_source and pool_rows must be positive")
    keyed_docs, num_docs = with_random_keys(
        checkpoint_rows(docs).filter(F.col("n_tokens") > 0), "doc_id", seed
    )
    num_pools = max(1, math.ceil(num_docs / pool_rows))
    items = project(
        keyed_docs,
        pool=F.pmod("draw", F.lit(num_pools)).cast("int"),
        draw="draw",
        tokens=F.col("row.n_tokens").cast("bigint"),
        source=F.col("row.source").cast("string"),
        cluster=F.col("row.cluster").cast("string"),
    )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("draw"), capacity, per_source)

    placement_columns = ("bin_id", "bin_offset", "token_start", "piece_tokens")
    chunks = (
        items.repartitionById(
            min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(
            pack, ", ".join(f"{name} bigint" for name in ("draw", *placement_columns))
        )
    )
    return unwrap_rows(keyed_docs.join(chunks, "draw"), *placement_columns)


def build_packed_sequences(
    docs: DataFrame, chunks: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Build one sequence per ``bin_id``, with ``token_ids`` and per-chunk ``doc_ids`` and ``offsets``.

    ``chunks`` must contain their documents' ``DOC_KEY_COLUMNS`` and must have been produced with
    the same ``tokenizer`` and ``capacity``.
    """
    texts = project(docs, text="text", **build_doc_keys()).dropDuplicates(
        list(DOC_KEY_COLUMNS)
    )
    encoded = texts.select(
        *DOC_KEY_COLUMNS,
        F.posexplode(tokenizer.encode("text", capacity)).alias("piece_no", "ids"),
    ).withColumn("token_start", F.col("piece_no").cast("bigint") * capacity)
    placements = chunks.select(
        *DOC_KEY_COLUMNS, "token_start", "doc_id", "bin_id", "bin_offset"
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "ids"))
    )
    return (
        encoded.join(placements, [*DOC_KEY_COLUMNS, "token_start"])
        .groupBy("bin_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "bin_id",
            F.flatten("parts.ids").alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.bin_offset").alias("offsets"),
        )
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[int | None],
    clusters: Sequence[int | None],
    capacity: int,
    per_source: int = MAX_PER_SOURCE,
) -> list[tuple[int, int]]:
    """Pack items in the given order and return each item's bin index and offset.

    ``sources`` and ``clusters`` are bit positions. Ties between bins go to the one opened first.
    """
    open_bins: list[tuple[int, int]] = []
    source_bitmaps: list[int] = []
    cluster_bitmaps: list[int] = []
    source_counts, placements = Counter(), []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = 0 if source is None else 1 << source
        cluster_bit = 0 if cluster is None else 1 << cluster
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            free_space, bin_index = open_bins[i]
            if not (
                source_bitmaps[bin_index] & source_bit
                or cluster_bitmaps[bin_index] & cluster_bit
            ):
                del open_bins[i]
                break
        else:
            free_space = capacity
            bin_index = len(source_bitmaps)
            source_bitmaps.append(0)
            cluster_bitmaps.append(0)
        placements.append((bin_index, capacity - free_space))
        cluster_bitmaps[bin_index] |= cluster_bit
        source_counts[bin_index, source] += 1
        if source_counts[bin_index, source] == per_source:
            source_bitmaps[bin_index] |= source_bit
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return placements


def _pack_pool(pool: pa.Table, capacity: int, per_source: int) -> pa.Table:
    tokens = pool["tokens"].to_numpy()
    chunk_counts = -(-tokens // capacity)
    doc_indices = np.repeat(np.arange(len(pool)), chunk_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * capacity
    sizes = np.minimum(tokens[doc_indices] - starts, capacity)

    # Pack sources and clusters that need most of the bins first, before other chunks fill them.
    sources, clusters = (
        _dictionary_encode(pool[name]) for name in ("source", "cluster")
    )
    bins_needed = np.maximum(_group_sizes(sources) / per_source, _group_sizes(clusters))
    is_high_conflict = 2 * bins_needed > max(2, (tokens % capacity).sum() / capacity)
    order = np.lexsort([-sizes, ~is_high_conflict[doc_indices]])
    doc_indices = doc_indices[order]
    starts = starts[order]
    sizes = sizes[order]

    sources = sources.take(doc_indices).to_pylist()
    clusters = clusters.take(doc_indices).to_pylist()
    bins, offsets = np.array(
        pack_best_fit(sizes.tolist(), sources, clusters, capacity, per_source)
    ).T
    return pa.table(
        {
            "draw": pool["draw"].take(doc_indices),
            "bin_id": pool["pool"][0].as_py() * _BINS_PER_POOL + bins,
            "bin_offset": offsets,
            "token_start": starts,
            "piece_tokens": sizes,
        }
    )


def _dictionary_encode(values: pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks().dictionary_encode().indices


def _group_sizes(codes: pa.Array) -> np.ndarray:
    """Return the number of rows sharing each row's code, or 1 if the code is null."""
    group_ids = pc.fill_null(codes, len(codes)).to_numpy()
    return np.where(group_ids < len(codes), np.bincount(group_ids)[group_ids], 1)
