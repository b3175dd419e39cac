"""Text processing within a task: size-bounded slicing, word tokenization and rolling hashes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, column

WHITE_SPACE = r"[\x20\x09-\x0D]"

# A task processes about this many bytes of text at a time, or a single text if that is larger.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def sanitize_text(text: ColumnOrName) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices of text, unless the session already configures a size.

    Both the JVM and Python keep several off-heap copies of a batch and do not release that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * SLICE_BYTES)


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of sanitized, non-null texts in an Arrow UDF."""
    set_default_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_slices(texts)])

    return apply_to_slices(sanitize_text(text))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of the texts, each covering about ``SLICE_BYTES``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, including the end offset."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


class TokenizedTexts:
    """The whitespace-separated words of a batch of texts, stored as flat arrays.

    For each word, ``code`` is its index in ``vocabulary``, ``text_no`` the index of its text,
    ``place`` its position in that text and ``room`` the number of words remaining in the text,
    including itself. ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(self.vocabulary).to_numpy() > 0)[codes]
        self.code = codes[is_word]
        self.text_no = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.text_no, minlength=len(texts))
        self.room = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self)
        )
        self.place = np.repeat(self.counts, self.counts) - self.room

    def __len__(self) -> int:
        return len(self.code)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes of each word."""
        digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(self.vocabulary)))
        halves = np.frombuffer(digests, "<u8")
        return halves[::2][self.code], halves[1::2][self.code]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer ``values`` for each text."""
        prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(prefix_sums[np.cumsum(self.counts)], prepend=0)

    def found_twice(
        self, rolling_hash: "RollingHash", starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the ``starts`` whose ``length``-gram also occurs at another start in its text."""
        keys = rolling_hash.windows(starts, length) + self.text_no[starts].astype(
            np.uint64
        )
        _, key_idx, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return starts[counts[key_idx] > 1]


class RollingHash:
    """Polynomial rolling hash over a sequence, with constant cost per window of any length."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )
        self._inverses = np.cumprod(np.full(len(values), _HASH_BASE_INVERSE, np.uint64))

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of the window of ``length`` values at each index in ``starts``."""
        return (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
