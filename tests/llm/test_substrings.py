"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_dataframe,
    generate_prose,
    words_of,
    write_corpus,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from viewtide.llm import jobs, substrings
from viewtide.llm.substrings import difference_cover, remove_repeated_passages

ROWS_PER_SALT = "spark.viewtide.rowsPerSalt"


def reference_substring_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduped = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduped


def make_overlapping_texts(window: int) -> list[str | None]:
    """Generate texts that share passages of about ``window`` words at every alignment.

    Also includes exact duplicates and texts drawn from a two-word vocabulary.
    """
    rng = random.Random(window)
    texts = []
    for shift in range(170):
        passage = generate_prose(rng, window + shift % 3 - 1)
        texts += [
            generate_prose(rng, shift % 13) + passage,
            generate_prose(rng, shift // 13) + passage + "end",
        ]
    boilerplate = generate_prose(rng, 60)
    texts += [
        generate_prose(rng, rng.randint(0, 30)) + boilerplate + generate_prose(rng, 5)
        for _ in range(150)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=120)) for _ in range(20)]
    texts += texts[:15] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("period", [*range(1, 22), 33, 50, 64, 97])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


@pytest.mark.parametrize(("window", "period"), [(20, 13), (7, 7), (50, 21)])
def test_substring_dedup_matches_reference(spark, window, period):
    texts = make_overlapping_texts(window)
    with settings(spark, LARGE_DATA_CONF if window == 20 else {}):
        docs_df = make_dataframe(spark, documents(texts, range(-100, len(texts))))
        rows_by_id = index_by_id(
            remove_repeated_passages(docs_df, window, period, bucket_bytes=20_000)
        )
    for doc_id, (text, expected_words) in enumerate(
        zip(texts, reference_substring_dedup(texts, window)), -100
    ):
        row = rows_by_id[doc_id]
        assert words_of(row["text"]) == expected_words
        assert (
            row["n_words"]
            == len(words_of(text))
            == row["n_removed"] + len(expected_words)
        )
        assert row["n_removed"] or row["text"] == text


def test_anchor_hash_collisions_do_not_hide_duplicates(spark, monkeypatch):
    short_key_dtype = np.dtype([("key", "<u2"), ("place", substrings._PLACE)])
    monkeypatch.setattr(substrings, "_ANCHOR", short_key_dtype)
    rng = random.Random(0)
    passages = [generate_prose(rng, 20) for _ in range(2_000)]
    texts = [*passages, *(f"first {passage}" for passage in passages)]
    deduped_df = remove_repeated_passages(make_dataframe(spark, documents(texts)))
    assert [
        count for _, count in collect_sorted_rows(deduped_df, "doc_id", "n_removed")
    ] == [0] * 2_000 + [20] * 2_000


@pytest.mark.parametrize(
    "limits",
    [{}, LARGE_DATA_CONF | {ROWS_PER_SALT: 100}, LARGE_DATA_CONF | {ROWS_PER_SALT: 1}],
    ids=["broadcast", "one shuffle", "many repeated ids"],
)
def test_handles_whitespace_and_null_or_duplicate_ids(spark, limits):
    texts = ["a b c", "a b c", "x\ty  a\nb c\n\nz ", "p q a b c\n", "a b c", "k l m"]
    docs_df = make_dataframe(spark, documents(texts, [1, 1, 2, 3, None, 2]))
    with settings(spark, limits):
        actual = remove_repeated_passages(docs_df, 3, 3).toArrow()
    assert actual.column_names == [*docs_df.columns, "n_words", "n_removed", "removed"]
    assert collect_sorted_rows(actual, "doc_id", "text", "removed") == [
        (None, "", [{"start": 0, "end": 3}]),
        (1, "a b c", []),
        (1, "a b c", []),
        (2, "k l m", []),
        (2, "x\ty  z ", [{"start": 2, "end": 5}]),
        (3, "p q", [{"start": 2, "end": 5}]),
    ]


@pytest.mark.parametrize("ids", [[1, 2, 3], [1, 2, 2]])
def test_large_corpus_is_shuffled_once(spark, tmp_path, capsys, ids):
    data_dir = write_corpus(tmp_path, documents=documents(["a b c d"] * 3, ids))
    with settings(spark, LARGE_DATA_CONF):
        deduped_df = remove_repeated_passages(jobs.read_corpus(spark, data_dir), 3, 3)
        assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 4, 4]
        deduped_df.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    # Both joins share one scan of the text column; a second scan reads the other columns.
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (2, 1)


def test_rejects_period_larger_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(make_dataframe(spark, []), window=5, period=7)
