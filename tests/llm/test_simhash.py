"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_dataframe,
    generate_prose,
    records,
    words_of,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from viewtide.llm import jobs, simhash
from viewtide.llm.vantage import VantagePointTree


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words_of(text)
    ]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_component_ids(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_close_pairs(fingerprints: np.ndarray, max_distance: int):
    for a, fingerprint in enumerate(fingerprints):
        for b in np.flatnonzero(
            np.bitwise_count(fingerprints[:a] ^ fingerprint) <= max_distance
        ):
            yield a, b


def make_clustered_fingerprints(rng: random.Random) -> np.ndarray:
    """Generate chains of close fingerprints, a dense cluster, and a group with equal low 32 bits."""
    fingerprints = {0, 2**64 - 1}
    for _ in range(700):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 4)):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    center = rng.getrandbits(64)
    varying_bits = rng.sample(range(64), 16)
    fingerprints |= {
        center ^ sum(rng.getrandbits(1) << bit for bit in varying_bits)
        for _ in range(900)
    }
    fingerprints |= {rng.getrandbits(18) << 32 | 77 for _ in range(400)}
    return np.array(sorted(fingerprints), np.uint64)


def test_near_duplicate_groups_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs = sorted(
        records(jobs.read_corpus(spark, data_dir)), key=lambda doc: doc["doc_id"]
    )
    fingerprints = np.array(
        [reference_fingerprint(doc["text"]) for doc in docs], np.uint64
    )
    roots = reference_component_ids(len(docs), brute_force_close_pairs(fingerprints, 3))
    assert len(set(roots)) < len(docs)
    assert collect_sorted_rows(jobs.group_near_duplicates(spark, data_dir)) == [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root]["doc_id"])
        for doc, fingerprint, root in zip(docs, fingerprints, roots)
    ]


def test_edge_case_fingerprints_match_reference(spark):
    groups = index_by_id(
        simhash.find_near_duplicate_groups(
            make_dataframe(spark, documents([*EDGE_CASE_TEXTS, "one two"]))
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert groups[doc_id]["fingerprint"] % 2**64 == reference_fingerprint(text)
    assert [groups[doc_id]["component_id"] for doc_id in (0, 1, 2, 3)] == [0, 0, 0, 3]
    assert groups[len(EDGE_CASE_TEXTS)]["component_id"] == EDGE_CASE_TEXTS.index(
        "One  TWO"
    )


@pytest.mark.parametrize(
    ("distance", "sample_bytes"), [(1, 1e6), (3, 1e6), (3, 1_500), (4, 1e6)]
)
def test_sharding_preserves_connected_components(
    spark, monkeypatch, distance, sample_bytes
):
    monkeypatch.setattr("viewtide.llm.vantage.SAMPLE_BYTES", sample_bytes)
    fingerprints = make_clustered_fingerprints(random.Random(distance))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, distance, shard_rows=400
    ).toArrow()
    endpoints = (
        np.searchsorted(fingerprints, edges[column].to_numpy().view(np.uint64))
        for column in "ab"
    )
    expected = list(brute_force_close_pairs(fingerprints, distance))
    assert reference_component_ids(
        len(fingerprints), zip(*endpoints)
    ) == reference_component_ids(len(fingerprints), expected)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**32, 50_000, np.uint64)
    tree = VantagePointTree(
        points, lambda others, point: np.bitwise_count(others ^ point), 64
    )
    leaf_visits = sum(len(rows) for _, rows in tree.walk(points[:500], np.ones(500)))
    assert max(map(len, tree.leaves)) <= 64
    assert leaf_visits < 0.05 * 500 * len(tree.leaves)


def test_dedup_keeps_one_row_per_group(spark):
    rng = random.Random(1)
    long_text, repeated_text, null_id_text, unique_text = (
        generate_prose(rng, size) for size in (3_000, 80, 80, 80)
    )
    texts = [
        long_text + " more",
        long_text,
        long_text.upper(),
        repeated_text,
        repeated_text,
        repeated_text,
        null_id_text,
        null_id_text,
        unique_text,
        None,
        "",
    ]
    ids = [5, 3, None, 8, 8, 9, None, None, 5, 20, 21]
    docs_df = make_dataframe(spark, documents(texts, ids))
    with settings(spark, LARGE_DATA_CONF):
        deduped_df = simhash.drop_near_duplicates(docs_df)
        assert deduped_df.columns == docs_df.columns
        actual = collect_sorted_rows(deduped_df, "doc_id", "text")
    assert actual == [
        (None, null_id_text),
        (3, long_text),
        (5, unique_text),
        (8, repeated_text),
        (20, None),
    ]


def test_dedup_is_independent_of_row_order(spark):
    rows = documents(
        ["one text under one id"] * 5 + ["quite another thing"], [7] * 5 + [8]
    )
    ascending, descending = (
        collect_sorted_rows(
            simhash.drop_near_duplicates(
                make_dataframe(spark, rows).orderBy(order).coalesce(1)
            )
        )
        for order in (F.asc("source"), F.desc("source"))
    )
    assert ascending == descending and [row[0] for row in ascending] == [7, 8]
