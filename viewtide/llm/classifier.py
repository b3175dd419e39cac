"""A k-nearest neighbors (kNN) classifier for text quality.

Each text is represented as a bag of terms: hashed words plus word-level features (character
classes, length and repetition). Latent semantic analysis (LSA), fitted on the labeled examples,
reduces the weighted terms to low-dimensional embeddings. The example embeddings are broadcast and
every document is compared with all of them, so scoring takes one pass with no shuffle.
"""

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.words import RollingHash, TokenizedTexts, map_texts, raw_bytes
from viewtide.session import checkpoint_rows

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NUM_NEIGHBORS = 15
# Neighbors are weighted by cosine similarity raised to this power, so that a few close matches of
# a rare type outweigh many loosely similar examples.
SIMILARITY_EXPONENT = 32

# Character classes that define a word's shape. Any other byte is treated as a lowercase letter.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:'\"-()",
    "!?",
    "#*$%&@+=~^_`",
    "|<>[]{}/\\",
)
_CHARACTER_CLASS_BITS = np.ones(256, np.uint8)
for _bit, _characters in enumerate(_CHARACTER_CLASSES, start=1):
    _CHARACTER_CLASS_BITS[list(_characters.encode())] = 1 << _bit

_WORD_TERMS = 748
_SHAPE_TERMS = 256
_LENGTH_TERMS = 16
_ECHO_TERMS = 4
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _ECHO_TERMS

_TEXTS_PER_BATCH = 1_000
_PRODUCTS_PER_BATCH = 1_000_000
_TIE_TOLERANCE = 1e-9


class NeighborModel(NamedTuple):
    """A fitted kNN model: IDF weights, LSA components, and example unit vectors and labels."""

    term_weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbor_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighborModel:
    """Fit the model on documents labeled 1 (good) or 0 in ``labels`` ``(doc_id, label)``.

    At most ``max_examples`` documents are sampled by ID hash, which limits the model size to
    ``8 * max_examples * (dimensions + 1)`` bytes plus a small overhead. Null IDs, null labels and
    texts with no words are ignored. Duplicate IDs count once, using their mean label.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    sampled_labels = checkpoint_rows(
        labels_by_doc.agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts("text", _serialize_term_vectors, "binary").alias("terms"),
        )
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_matrix = (
        raw_bytes(examples["terms"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, _NUM_TERMS)
    )
    has_words = term_matrix.any(axis=1)
    return _fit_lsa(
        term_matrix[has_words], examples["label"].to_numpy()[has_words], dimensions
    )


def score_quality(
    docs: DataFrame, model: NeighborModel, neighbors: int = NUM_NEIGHBORS
) -> DataFrame:
    """Add a ``score`` column in [0, 1]: the similarity-weighted mean label of the nearest examples.

    Scores depend only on the text, so duplicates score the same. Examples tied with the k-th
    neighbor are included. Texts with no words score 0, and texts with no similar example score 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        predict = partial(
            _predict_knn_scores,
            model=NeighborModel(*broadcast_model.value),
            neighbors=neighbors,
        )
        return pa.array(
            np.concatenate([predict(batch) for batch in _batch_texts(texts)])
        )

    return docs.withColumn("score", map_texts("text", score_texts, "double"))


def embed_texts(texts: pa.Array, model: NeighborModel) -> np.ndarray:
    """Embed texts as unit vectors in the model's LSA space. Texts with no words get zero vectors."""
    return _l2_normalize(
        _build_term_matrix(texts) * model.term_weights @ model.directions
    )


def _batch_texts(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start:][:_TEXTS_PER_BATCH]
        for start in range(0, len(texts) or 1, _TEXTS_PER_BATCH)
    ]


def _build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Build a document-term matrix with entries ``sqrt(term count / word count)``."""
    words = TokenizedTexts(texts)
    vocab_bytes, offsets = raw_bytes(words.vocabulary)
    shapes = np.bitwise_or.reduceat(
        np.append(_CHARACTER_CLASS_BITS[vocab_bytes], 0), offsets[:-1]
    )
    hashes = words.hashes()[0]
    feature_groups = (
        (_WORD_TERMS, (hashes % _WORD_TERMS).astype(np.int64)),
        (_SHAPE_TERMS, shapes[words.code]),
        (
            _LENGTH_TERMS,
            np.minimum(np.diff(offsets) // 2, _LENGTH_TERMS - 1)[words.code],
        ),
        (_ECHO_TERMS, _compute_repetition_flags(words, hashes)),
    )
    term_counts = [
        np.bincount(
            words.text_no * size + term_ids, minlength=len(texts) * size
        ).reshape(-1, size)
        for size, term_ids in feature_groups
    ]
    return np.sqrt(
        np.hstack(term_counts) / np.maximum(words.counts, 1)[:, None]
    ).astype(np.float16)


def _compute_repetition_flags(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return bit flags per word: 1 if it repeats the previous word, 2 if it starts a repeated 3-gram."""
    flags = ((words.code == np.roll(words.code, 1)) & (words.place > 0)).astype(
        np.int64
    )
    trigram_starts = np.flatnonzero(words.room >= 3)
    flags[words.found_twice(RollingHash(hashes), trigram_starts, 3)] += 2
    return flags


def _serialize_term_vectors(texts: pa.Array) -> pa.Array:
    rows = [
        row.tobytes()
        for batch in _batch_texts(texts)
        for row in _build_term_matrix(batch)
    ]
    return pa.array(rows, pa.binary())


def _fit_lsa(
    term_matrix: np.ndarray, labels: np.ndarray, dimensions: int
) -> NeighborModel:
    """Apply IDF weighting and project the examples onto the top singular vectors."""
    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
    )
    blocks = np.array_split(term_matrix, len(term_matrix) // _TEXTS_PER_BATCH + 1)
    tfidf_blocks = (_l2_normalize(block * idf) for block in blocks)
    _, components = np.linalg.eigh(sum(block.T @ block for block in tfidf_blocks))
    components = components[:, ::-1][:, : min(dimensions, len(term_matrix))].copy()
    embeddings = np.vstack(
        [_l2_normalize(block * idf @ components) for block in blocks]
    )
    return NeighborModel(idf, components, embeddings, labels)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _predict_knn_scores(
    texts: pa.Array, model: NeighborModel, neighbors: int
) -> np.ndarray:
    embeddings = embed_texts(texts, model)
    scores = np.where(
        pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy(), 0.5, 0.0
    )
    if not (num_examples := len(model.labels)):
        return scores
    kth = max(0, num_examples - neighbors)
    batch_size = max(1, _PRODUCTS_PER_BATCH // num_examples)
    for start in range(0, len(embeddings), batch_size):
        similarities = embeddings[start : start + batch_size] @ model.vectors.T
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_idx, neighbor_idx = np.divmod(
            np.flatnonzero(similarities >= thresholds), num_examples
        )
        weights = similarities[text_idx, neighbor_idx] ** SIMILARITY_EXPONENT
        total_weight = np.bincount(text_idx, weights, len(similarities))
        positive_weight = np.bincount(
            text_idx, weights * model.labels[neighbor_idx], len(similarities)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    return scores.round(9)
