"""Helpers for building small test corpora. All texts, ids and credentials are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Edge cases for word splitting. A no-break space and U+001C are not word delimiters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO",
    "\n lead and trail \n",
    "no break a\x1cb   ÉÈ éè 😀 漢字 \x00",
    "x" * 70_000,
    "echo " * 30_000,
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row draw count cell tokens serial doc_key text_key text_hash ranges cut cuts lane place "
    "partition first component fingerprint pool start _salt a.b"
).split()

_SYLLABLES = "ka lo mi ten ar ous be ri dun sel ph ing".split()
_COMMON_WORDS = "the of and to in is it".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate synthetic sentences with few repeated phrases."""

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    )


def documents(
    texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> list[dict]:
    texts = list(texts)
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ("en", "en", "de", None)[index % 4],
            "source": ("big", "big", "a", "b", None)[index % 5],
            "n_chars": None if text is None else len(text),
        }
        for index, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]


def make_dataframe(
    spark: SparkSession, rows: list[dict], dataset_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[dataset_name])
    ).repartition(3)


def write_corpus(corpus_dir: Path, **datasets: list[dict]) -> str:
    """Write all datasets as Parquet and return the directory. Omitted datasets are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(datasets.get(name, []), schema)
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in records(df)}
