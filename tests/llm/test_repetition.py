"""Test repetition metrics against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_dataframe,
    generate_prose,
    words_of,
)
from viewtide.llm.repetition import apply_repetition_rules


def reference_metrics(text: str | None) -> dict[str, float]:
    words = words_of(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))

    def find_repeated_words(ngram_size: int) -> list[str]:
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        counts = Counter(ngrams)
        covered_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(ngram_size)
        }
        return [words[index] for index in covered_indices]

    duplicate_lines = [
        line for i, line in enumerate(lines) if words_of(line) and line in lines[:i]
    ]
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_words(3)),
        "dup_line_share": sum(map(len, words_of(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        **{
            f"dup_{n}gram_share": sum(map(len, find_repeated_words(n)))
            / max(word_chars, 1)
            for n in (3, 5, 8, 10)
        },
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é😀 ", "#<> ", "\n", "\r\n", " \n", "a b\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, *texts[:5], generate_prose(rng, 500) * 2]
    actual = index_by_id(
        apply_repetition_rules(make_dataframe(spark, documents(texts)))
    )
    for doc_id, text in enumerate(texts):
        expected = reference_metrics(text)
        assert {name: actual[doc_id][name] for name in expected} == pytest.approx(
            expected
        )


def test_rules_at_threshold_boundaries(spark):
    def make_unique_words(count: int, prefix: str) -> str:
        return " ".join(f"{prefix}{index:03d}" for index in range(count))

    def make_repeated_trigrams(count: int) -> str:
        return " ".join(f"a{n} b{n} c{n} x{n} a{n} b{n} c{n}" for n in range(count))

    cases = [
        (make_unique_words(50, "w"), False, []),
        (make_unique_words(49, "w"), True, ["min_words"]),
        (None, True, ["min_words"]),
        (f"{make_repeated_trigrams(10)} {make_unique_words(50, 'w')}", False, []),
        (
            f"{make_repeated_trigrams(10)} {make_unique_words(49, 'w')}",
            True,
            ["repeat_words"],
        ),
        (
            f"{make_unique_words(10, 'r')} {make_unique_words(80, 'w')} {make_unique_words(10, 'r')}",
            False,
            [],
        ),
        (
            f"{make_unique_words(10, 'r')} {make_unique_words(79, 'w')} {make_unique_words(10, 'r')}",
            False,
            ["dup_10grams"],
        ),
        (
            "".join(
                f"{make_unique_words(8, f's{n}')}\nsubscribe-to-our-newsletter\n"
                for n in range(8)
            ),
            False,
            ["dup_lines"],
        ),
    ]
    results = index_by_id(
        apply_repetition_rules(
            make_dataframe(spark, documents(case[0] for case in cases))
        )
    )
    for doc_id, (_, base_failed, failed_rules) in enumerate(cases):
        actual = [
            results[doc_id][name] for name in ("base_failed", "failed_rules", "kept")
        ]
        assert actual == [base_failed, failed_rules, not failed_rules]
