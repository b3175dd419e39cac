"""Test bin packing against a brute-force reference, and tokenization for a lossless round trip."""

import base64
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_prose,
    records,
)
from viewtide.llm import jobs, packing, tokens


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 12), *[st.none() | st.integers(0, 4)] * 2), max_size=60
    ),
    st.integers(1, 3),
)
def test_best_fit_selects_fullest_eligible_bin(items, max_per_source):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if sum(item[0] for item in bin_items) + size <= 12
            and (
                source is None
                or sum(item[1] == source for item in bin_items) < max_per_source
            )
            and (cluster is None or all(item[2] != cluster for item in bin_items))
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [] if candidates else [[]]
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    columns = [[item[index] for item in items] for index in range(3)]
    assert packing.pack_best_fit(*columns, 12, max_per_source) == expected


def test_packs_all_tokens_densely_without_conflicts(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 130) for _ in range(3_000)] + [100, 5_000, 0, None]
    rows = [
        (
            n,
            rng.choice(["big", *"abcdefg", None]),
            rng.choice([0, n, n, n, n, None]),
            size,
        )
        for n, size in enumerate(sizes)
    ]
    rows += [rows[0]] * 30 + [(None, None, None, 5)] * 2
    docs = spark.createDataFrame(
        rows, "doc_id bigint, source string, cluster int, n_tokens int"
    )
    bins, piece_counts = defaultdict(list), Counter()
    for piece in records(
        packing.pack_documents(docs, 100, per_source=2, pool_rows=700)
    ):
        bins[piece["bin_id"]].append(piece)
        piece_counts[piece["doc_id"], piece["token_start"], piece["piece_tokens"]] += 1

    assert piece_counts == Counter(
        (doc_id, start, min(100, size - start))
        for doc_id, _, _, size in rows
        for start in range(0, size or 0, 100)
    )
    for pieces in bins.values():
        used_tokens = 0
        for piece in sorted(pieces, key=lambda piece: piece["bin_offset"]):
            assert piece["bin_offset"] == used_tokens
            used_tokens += piece["piece_tokens"]
        assert used_tokens <= 100
        for column, limit in (("source", 2), ("cluster", 1)):
            value_counts = Counter(
                piece[column] for piece in pieces if piece[column] is not None
            )
            assert max(value_counts.values(), default=0) <= limit
    assert sum(row[3] or 0 for row in rows) > 0.97 * 100 * len(bins)


def test_skewed_source_uses_minimum_number_of_bins(spark):
    rng = random.Random(2)
    rows = [
        (n, f"s{n % 60}" if n % 3 else "big", n, rng.randint(1, 60)) for n in range(900)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, source string, cluster int, n_tokens int"
    )
    assert packing.pack_documents(docs, 100).select("bin_id").distinct().count() == 300


def test_chunked_tokenization_matches_full_text_encoding(spark, encoding):
    fragments = [
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "\x1c",
        "'s",
        "it",
        "É",
        "42",
        "?!",
        "漢",
        "😀",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1_000)
    ]
    tokenizer = tokens.Tokenizer(spark)
    docs = make_dataframe(
        spark, documents([*texts, None, "<|endoftext|>", generate_prose(rng, 5_000)])
    )
    token_ids = F.flatten(tokenizer.encode("text", piece_tokens=7))
    for row in records(
        docs.withColumns({"ids": token_ids, "count": tokenizer.count("text")})
    ):
        expected = [*encoding.encode_ordinary(row["text"] or ""), tokenizer.end_of_text]
        assert (row["ids"], row["count"]) == (expected, len(expected))


def test_packed_sequences_decode_to_original_texts(spark, encoding):
    rng = random.Random(1)
    texts = (
        [generate_prose(rng, rng.randint(1, 90)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["copy"] * 3
    )
    docs = make_dataframe(spark, documents(texts))
    tokenizer = tokens.Tokenizer(spark)
    plan_df = jobs.build_packing_plan(docs, tokenizer, capacity=128)
    packed_df = packing.build_packed_sequences(docs, plan_df, tokenizer, capacity=128)
    sequences = {row["bin_id"]: row["token_ids"] for row in records(packed_df)}
    tokens_by_doc = defaultdict(list)
    for piece in records(plan_df.orderBy("token_start")):
        tail = sequences[piece["bin_id"]][piece["bin_offset"] :]
        tokens_by_doc[piece["doc_id"]] += tail[: piece["piece_tokens"]]
    assert [encoding.decode(tokens_by_doc[n][:-1]) for n in range(len(texts))] == [
        t or "" for t in texts
    ]
    assert sum(map(len, sequences.values())) == sum(map(len, tokens_by_doc.values()))
