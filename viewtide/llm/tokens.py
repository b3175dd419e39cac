"""Token counting and encoding with a byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from viewtide.functions.columns import ColumnOrName
from viewtide.llm.words import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long texts are encoded in chunks. A chunk ends before a word's leading space, a boundary that no
# token spans. Only runs that exceed the chunk size without such a space are split elsewhere.
_CHUNK_PATTERN = re.compile(r".{1,10000}(?=\Z| \S)|.{10000}", re.DOTALL)


class Tokenizer:
    """Column functions that tokenize text with the vocabulary in a ``.tiktoken`` ranks file.

    The file is read on the driver and broadcast. The path defaults to ``DEFAULT_VOCABULARY`` in
    the directory given by the ``TOKENIZER_DIR`` environment variable. The ``end_of_text`` token
    is appended to every text, so a null or empty text encodes to just that token.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str | None = None):
        if not vocabulary_path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file, or its folder in TOKENIZER_DIR")
        path = Path(
            vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self.end_of_text = max(ranks.values()) + 1
        self._encoder = _Encoder(spark.sparkContext.broadcast(ranks), self.end_of_text)

    def count(self, text: ColumnOrName) -> Column:
        """Return the number of tokens in the text."""
        encoder = self._encoder
        return map_texts(
            text, lambda texts: pa.array(map(len, encoder(texts)), "int64"), "bigint"
        )

    def encode(self, text: ColumnOrName, piece_tokens: int) -> Column:
        """Return the text's token ids in pieces of ``piece_tokens``; the last may be shorter."""
        encoder = self._encoder

        def encode_batch(texts: pa.Array) -> pa.Array:
            pieces = [
                [
                    token_ids[start : start + piece_tokens]
                    for start in range(0, len(token_ids), piece_tokens)
                ]
                for token_ids in encoder(texts)
            ]
            return pa.array(pieces, pa.list_(pa.list_(pa.int32())))

        return map_texts(text, encode_batch, "array<array<int>>")


class _Encoder:
    """The part of a tokenizer that is serialized and sent to executors."""

    def __init__(self, ranks: Broadcast, end_of_text: int):
        self._ranks = ranks
        self._end_of_text = end_of_text

    def __call__(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in texts.to_pylist():
            token_ids = []
            for chunk in _CHUNK_PATTERN.findall(text):
                token_ids += self._encoding.encode_ordinary(chunk)
            yield [*token_ids, self._end_of_text]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )
