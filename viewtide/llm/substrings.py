"""Substring deduplication: remove passages that repeat earlier text, using difference covers.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by the same small offset. *Anchors* are the short word n-grams that start at those
residues. Two equal windows therefore share an anchor at the same offset, regardless of position:

1. Hash only the anchors (4 of every 13 positions by default) and find the duplicated ones.
2. Extend each duplicated anchor in both directions to the windows that contain it. Compare windows
   by their bucket plus 96 more hash bits, and remove all but the first occurrence of each.

Occurrences are never compared pairwise. They are shuffled as packed binary records, in a number of
buckets that scales with the corpus. Each task deduplicates map-side and shuffles one record per
fingerprint, so a very common passage does not skew any bucket. The texts are not shuffled as long
as the matches can be broadcast. Otherwise they are shuffled once, and both the extension and the
removal steps reuse that shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.metrics import total
from viewtide.llm.frames import (
    DOC_KEY_COLUMNS,
    join_adaptively,
    wrap_rows,
    build_doc_keys,
    unwrap_rows,
)
from viewtide.llm.words import (
    RollingHash,
    TokenizedTexts,
    as_bytes,
    build_coverage_mask,
    sanitize_text,
    set_default_arrow_batch_size,
    raw_bytes,
    iter_slices,
)
from viewtide.operators.joins import fits_broadcast
from viewtide.session import limit, checkpoint_rows, get_shuffle_partitions

WINDOW_WORDS = 20
PERIOD = 13
# Bytes of input text per bucket, which bounds how much a task holds in memory at once.
BUCKET_BYTES = 12 << 20

_RECORDS_AT_ONCE = 500_000
_IN_WORD = np.array([not bytes([byte]).isspace() for byte in range(256)])

_PLACE = np.dtype([("doc_key", "<i8"), ("text_key", "<i4"), ("start", "<i4")])
# A short key is enough: anchor hash collisions within a bucket only add candidate windows.
_ANCHOR = np.dtype([("key", "<u4"), ("place", _PLACE)])
_WINDOW = np.dtype([("key", "<u8"), ("rest", "<u4"), ("place", _PLACE)])
_PACKED = "bucket int, settled boolean, records binary"

# The records from a slice of documents, and the hash that determines each record's bucket.
Occurrences = tuple[np.ndarray, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    period: int = PERIOD,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id`` or at a prior position in the same one,
    based on the original input. Whitespace between the remaining words is preserved. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed`` (end-exclusive word position ranges).

    Every row is returned, and null texts stay null. Null ids sort last, and texts that share an id
    are ordered by hash. Duplicate rows count as one document and are not matched against each other.
    """
    if not 1 <= period <= window:
        raise ValueError(
            f"the period must be between 1 and the window's {window} words"
        )
    set_default_arrow_batch_size(docs.sparkSession)
    keys = build_doc_keys()
    text_bytes = total(F.octet_length(sanitize_text("text")))
    corpus_bytes, num_duplicate_ids = docs.agg(
        text_bytes, F.count("*") - F.count_distinct("doc_id")
    ).first()
    if not num_duplicate_ids:
        # The ids are already unique, and a constant column compresses to almost nothing.
        keys["text_key"] = F.lit(0)
    rows = wrap_rows(docs, text="text", **keys)
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit("")))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(corpus_bytes / bucket_bytes))

    hash_anchors = partial(
        _hash_anchors, cover=difference_cover(period), period=period, window=window
    )
    duplicate_anchors = _find_duplicate_occurrences(
        rows.drop("row"), hash_anchors, _ANCHOR, num_buckets, spare_first=False
    )
    candidate_ranges = checkpoint_rows(
        _build_merged_ranges(duplicate_anchors, num_buckets, 1 - period, 1)
    )
    marked = _mark_repeats(
        rows, candidate_ranges, window, num_buckets, num_duplicate_ids
    )

    remove_ranges_udf = F.arrow_udf(
        _remove_word_ranges,
        "text string, n_words bigint, removed array<struct<start:int,end:int>>",
    )
    deduplicated = marked.withColumn(
        "cut", remove_ranges_udf(sanitize_text("text"), "ranges")
    )
    n_removed = F.aggregate(
        "cut.removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return unwrap_rows(
        deduplicated,
        F.coalesce("cut.text", "text").alias("text"),
        "cut.n_words",
        n_removed.cast("bigint").alias("n_removed"),
        "cut.removed",
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences cover every residue modulo ``period``.

    For short periods the cover has minimum size. For longer ones it consists of the first
    ``ceil(sqrt(period))`` residues and the multiples of that number.
    """
    step = math.isqrt(period - 1) + 1
    for size in range(step, 2 * step) if period <= 32 else ():
        for residues in combinations(range(1, period), size - 1):
            cover = (0, *residues)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    return tuple(
        sorted({*range(step), *(k * step % period for k in range(1, step + 1))})
    )


def _mark_repeats(
    rows: DataFrame,
    candidate_ranges: DataFrame,
    window: int,
    num_buckets: int,
    num_duplicate_ids: int,
) -> DataFrame:
    """Add the ``ranges`` to remove, found among the windows that start in ``candidate_ranges``."""
    join_keys = list(DOC_KEY_COLUMNS)
    texts = rows.drop("row")

    def find_removal_ranges(candidates: DataFrame) -> DataFrame:
        hash_windows = partial(_hash_candidate_windows, window=window)
        duplicate_windows = _find_duplicate_occurrences(
            candidates, hash_windows, _WINDOW, num_buckets, spare_first=True
        )
        return _build_merged_ranges(duplicate_windows, num_buckets, 0, window)

    if fits_broadcast(candidate_ranges):
        candidate_ranges = F.broadcast(candidate_ranges)
    elif num_duplicate_ids <= limit(rows.sparkSession, "rowsPerSalt"):
        # Both joins read the same columns of the texts in one plan, so Spark reuses the shuffle.
        # It cannot split a skewed key in such a join chain, hence the limit on duplicate ids.
        texts = texts.dropDuplicates(join_keys) if num_duplicate_ids else texts
        marked = texts.join(
            find_removal_ranges(texts.join(candidate_ranges, join_keys)),
            join_keys,
            "left",
        )
        return marked.join(rows.drop("text"), join_keys)
    return join_adaptively(
        rows,
        find_removal_ranges(texts.join(candidate_ranges, join_keys)),
        join_keys,
        "left",
    )


def _hash_anchors(
    docs: pa.RecordBatch, cover: tuple[int, ...], period: int, window: int
) -> Occurrences:
    words = TokenizedTexts(docs["text"])
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), cover)[words.place % period]
    starts = np.flatnonzero(in_cover & (words.room >= anchor_length))
    hashes = RollingHash(words.hashes()[0]).windows(starts, anchor_length)
    records = _build_position_records(docs, words, starts, _ANCHOR)
    records["key"] = hashes
    return records, hashes >> 32


def _hash_candidate_windows(docs: pa.RecordBatch, window: int) -> Occurrences:
    """Hash the windows that start in each document's ``ranges``, around its duplicated anchors."""
    words = TokenizedTexts(docs["text"])
    data, offsets = raw_bytes(docs["ranges"])
    text_idx = np.repeat(np.arange(len(docs)), np.diff(offsets) // 4)
    word_offsets = np.cumsum(words.counts) - words.counts
    bounds = word_offsets[text_idx] + data.view("<i4").clip(0, words.counts[text_idx])
    starts = np.flatnonzero(
        build_coverage_mask(bounds[::2], bounds[1::2], len(words))
        & (words.room >= window)
    )
    records = _build_position_records(docs, words, starts, _WINDOW)
    primary_hashes, secondary_hashes = (
        RollingHash(hashes).windows(starts, window) for hashes in words.hashes()
    )
    records["key"], records["rest"] = primary_hashes, secondary_hashes
    return records, secondary_hashes >> 32


def _build_position_records(
    docs: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, kind: np.dtype
) -> np.ndarray:
    records = np.empty(len(starts), kind)
    for name in DOC_KEY_COLUMNS:
        records["place"][name] = docs[name].to_numpy()[words.text_no[starts]]
    records["place"]["start"] = words.place[starts]
    return records


def _find_duplicate_occurrences(
    docs: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    kind: np.dtype,
    num_buckets: int,
    spare_first: bool,
) -> DataFrame:
    """Return the positions of occurrences with a duplicated fingerprint, bucketed by document."""

    def serialize_positions(positions: np.ndarray) -> pa.RecordBatch:
        return _serialize_buckets(
            positions,
            (positions["doc_key"] ^ positions["text_key"]) % num_buckets,
            settled=True,
        )

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        occurrences = (
            extract_occurrences(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch["text"])
        )
        for records, hashes in _batch_occurrences(occurrences):
            first_rows, duplicate_positions = _match_fingerprints(
                records, spare_first, hashes
            )
            yield serialize_positions(duplicate_positions)
            yield _serialize_buckets(
                records.take(first_rows),
                hashes[first_rows] % num_buckets,
                settled=False,
            )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        _, duplicate_positions = _match_fingerprints(
            _deserialize_bucket(bucket, kind, settled=False), spare_first
        )
        positions = np.concatenate(
            [duplicate_positions, _deserialize_bucket(bucket, _PLACE, settled=True)]
        )
        return pa.table(serialize_positions(positions))

    combined = docs.withColumn("text", sanitize_text("text")).mapInArrow(
        combine_partition, _PACKED
    )
    return _apply_per_bucket(combined, num_buckets, reduce_bucket, _PACKED)


def _match_fingerprints(
    records: np.ndarray, spare_first: bool, *bucket_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each fingerprint's first record and the positions of duplicate records.

    Before records are bucketed, their ``bucket_hashes`` are compared as part of the fingerprint.
    """
    key_order = np.argsort(records["key"])
    matches_previous = _equals_previous(records["key"][key_order])
    has_duplicate_key = matches_previous | np.roll(matches_previous, -1)

    rows = key_order[has_duplicate_key]
    hash_parts = [*(records[name] for name in records.dtype.names[:-1]), *bucket_hashes]
    fingerprint = [part[rows] for part in hash_parts]
    position_fields = [records["place"][name][rows] for name in _PLACE.names]
    order = np.lexsort([*fingerprint, *position_fields][::-1])
    rows = rows[order]
    is_group_start = ~np.all(
        [_equals_previous(part[order]) for part in fingerprint], axis=0
    )
    positions = records["place"].take(rows)
    if spare_first:
        positions = positions.compress(
            positions
            != positions.compress(is_group_start).take(np.cumsum(is_group_start) - 1)
        )
    return (
        np.concatenate([key_order[~has_duplicate_key], rows[is_group_start]]),
        positions,
    )


def _equals_previous(values: np.ndarray) -> np.ndarray:
    is_equal = np.zeros(len(values), bool)
    is_equal[1:] = values[1:] == values[:-1]
    return is_equal


def _build_merged_ranges(
    positions_df: DataFrame, num_buckets: int, start_offset: int, end_offset: int
) -> DataFrame:
    """Merge and serialize each document's ranges ``[start + start_offset, start + end_offset)``."""

    def merge_ranges(bucket: pa.Table) -> pa.Table:
        positions = _deserialize_bucket(bucket, _PLACE, settled=True)
        positions = positions.take(
            np.lexsort([positions[name] for name in reversed(_PLACE.names)])
        )
        is_doc_start = ~(
            _equals_previous(positions["doc_key"])
            & _equals_previous(positions["text_key"])
        )
        is_range_start = is_doc_start | (
            np.diff(positions["start"], prepend=0) > end_offset - start_offset
        )
        bounds = [
            positions["start"][is_range_start] + start_offset,
            positions["start"][np.roll(is_range_start, -1)] + end_offset,
        ]
        ranges = _to_binary_array(
            np.stack(bounds, axis=1), np.flatnonzero(is_doc_start[is_range_start])
        )
        return pa.table(
            {
                **{name: positions[name][is_doc_start] for name in DOC_KEY_COLUMNS},
                "ranges": ranges,
            }
        )

    return _apply_per_bucket(
        positions_df,
        num_buckets,
        merge_ranges,
        "doc_key bigint, text_key int, ranges binary",
    )


def _apply_per_bucket(
    packed_df: DataFrame,
    num_buckets: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    num_partitions = min(num_buckets, get_shuffle_partitions(packed_df.sparkSession))
    return (
        packed_df.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )


def _batch_occurrences(chunks: Iterable[Occurrences]) -> Iterator[Occurrences]:
    buffer, num_records = [], 0
    for occurrences in chunks:
        buffer.append(occurrences)
        num_records += len(occurrences[0])
        if num_records >= _RECORDS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_records = [], 0
    if num_records:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _serialize_buckets(
    records: np.ndarray, bucket_ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Serialize records into one row per bucket, clustered by document for better compression."""
    positions = records if settled else records["place"]
    order = np.argsort(
        bucket_ids.astype(np.int64) << 32 | positions["doc_key"] & 0xFFFFFFFF
    )
    bucket_ids = bucket_ids[order].astype(np.int32)
    starts = np.flatnonzero(~_equals_previous(bucket_ids))
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts],
            "settled": np.full(len(starts), settled),
            "records": _to_binary_array(records.take(order), starts),
        }
    )


def _deserialize_bucket(bucket: pa.Table, kind: np.dtype, settled: bool) -> np.ndarray:
    payloads = bucket["records"].filter(bucket["settled"].to_numpy() == settled)
    return np.frombuffer(raw_bytes(payloads.combine_chunks())[0], kind)


def _to_binary_array(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize rows into a binary array, beginning a new element at each index in ``starts``."""
    offsets = np.append(starts * rows[:1].nbytes, rows.nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _remove_word_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove the given word ranges from each text. The output ``text`` is null if unchanged."""
    rows = []
    for text, packed_ranges in zip(as_bytes(texts), ranges.to_pylist()):
        removed = np.frombuffer(packed_ranges or b"", "<i4").reshape(-1, 2).tolist()
        rows.append(
            {
                "text": _remove_words(text, removed) if removed else None,
                "n_words": len(text.split()),
                "removed": list(map(tuple, removed)),
            }
        )
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.array(
        rows,
        pa.struct({"text": pa.string(), "n_words": pa.int64(), "removed": ranges_type}),
    )


def _remove_words(text: bytes, removed: list[list[int]]) -> bytes:
    """Remove word ranges and the whitespace after them (also before them at the end of the text)."""
    in_word = _IN_WORD[np.frombuffer(b" " + text, np.uint8)]
    starts = np.append(np.flatnonzero(in_word[1:] & ~in_word[:-1]), len(text))
    bounds = [0, *starts[np.ravel(removed)].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining_text.rstrip() if bounds[-2] == len(text) else remaining_text
