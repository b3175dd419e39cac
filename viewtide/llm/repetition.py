"""Repetition quality rules, based on the fraction of a text in duplicate n-grams and lines.

Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.frames import with_struct_fields
from viewtide.llm.words import (
    RollingHash,
    TokenizedTexts,
    build_coverage_mask,
    map_texts,
    raw_bytes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Maximum fraction of a text's word characters in repeated n-grams (keyed by n) and duplicate lines.
# Thresholds follow Rae et al., "Scaling Language Models" (2021). The n-gram thresholds are doubled
# because first occurrences are also counted here.
NGRAM_LIMITS = MappingProxyType({5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20})
LINE_LIMIT = 0.2

SYMBOLS = b"#*$%&|<>"

_REPEAT_NGRAM_SIZE = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def apply_repetition_rules(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Add repetition metrics and rule results to each document.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOLS``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line; ``dup_line_share``:
      the fraction of word characters in those lines.
    - ``n_repeat_words``: words in a repeated 3-gram; ``dup_<n>gram_share``: the fraction of word
      characters in repeated n-grams. Both include the first occurrence.
    - ``base_failed``: fewer than ``min_words`` words, or more than half of them repeated.
    - ``failed_rules``: the names of all failed rules; ``kept``: true if no rule failed.

    A value equal to its threshold passes. Null or empty texts get all-zero metrics and fail the
    length rule. Every row is evaluated independently, including duplicates. N-grams are compared
    by 64-bit hashes.
    """
    lengths = sorted({_REPEAT_NGRAM_SIZE, *ngram_limits})
    share_columns = ["dup_line_share", *map(_ngram_share_column_name, lengths)]
    schema = [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in share_columns),
    ]
    metrics = map_texts(
        "text", partial(_compute_metrics, lengths=lengths), ", ".join(schema)
    )

    is_too_short = F.col("n_words") < min_words
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    rules = {
        "min_words": is_too_short,
        "repeat_words": is_repetitive,
        "dup_lines": F.col("dup_line_share") > line_limit,
        **{
            f"dup_{n}grams": F.col(_ngram_share_column_name(n)) > limit
            for n, limit in ngram_limits.items()
        },
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    result_columns = {
        "base_failed": is_too_short | is_repetitive,
        "failed_rules": failed_rules,
        "kept": F.size(failed_rules) == 0,
    }
    return with_struct_fields(docs, metrics).withColumns(result_columns)


def _ngram_share_column_name(length: int) -> str:
    return f"dup_{length}gram_share"


def _compute_metrics(texts: pa.Array, lengths: Sequence[int]) -> pa.StructArray:
    words = TokenizedTexts(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.code]
    word_chars = words.per_text(word_lengths)
    repeat_masks = _find_repeated_ngrams(words, lengths)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    data, offsets = raw_bytes(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": words.per_text(repeat_masks[_REPEAT_NGRAM_SIZE]),
        "dup_line_share": dup_line_chars / np.maximum(word_chars, 1),
    }
    for length, mask in repeat_masks.items():
        metrics[_ngram_share_column_name(length)] = words.per_text(
            word_lengths * mask
        ) / np.maximum(word_chars, 1)
    return pa.record_batch(metrics).to_struct_array()


def _find_repeated_ngrams(
    words: TokenizedTexts, lengths: Sequence[int]
) -> dict[int, np.ndarray]:
    """Return a mask per n-gram length of the words in n-grams repeated within the same text.

    ``lengths`` must be in ascending order.
    """
    rolling_hash = RollingHash(words.hashes()[0])
    masks = {}
    # A repeated n-gram's prefix is also repeated, so each length prunes the candidates for the next.
    starts = np.arange(len(words))
    for length in lengths:
        starts = words.found_twice(
            rolling_hash, starts[words.room[starts] >= length], length
        )
        masks[length] = build_coverage_mask(starts, starts + length, len(words))
    return masks


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicate lines and their word characters.

    First occurrences and lines without words are excluded.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    dup_indices = np.delete(
        np.arange(len(lines)), np.unique(keys, return_index=True)[1]
    )
    words = TokenizedTexts(lines.take(dup_indices))
    word_chars = words.per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.code])
    return (
        np.bincount(text_indices[dup_indices[word_chars > 0]], minlength=len(texts)),
        np.bincount(
            text_indices[dup_indices], weights=word_chars, minlength=len(texts)
        ),
    )
