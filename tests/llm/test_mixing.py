"""Test raking against targets and a closed-form solution, and clustering against known topics."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import records
from tests.support import assert_same_rows, collect_sorted_rows, settings
from viewtide.llm.mixing import mix_to_targets, mixture_report
from viewtide.llm.topics import with_topics, word_sketch

COLUMNS = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents with correlated margins, a dominant source and null categories."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["big", "a", "b", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de", None], [8 if source == "big" else 3, 2, 1])[0]
        topic = rng.choices([0, 1], [3 if lang == "en" else 1, 1])[0]
        rows.append((doc_id, source, lang, topic, rng.randint(1, 400)))
    return spark.createDataFrame(rows, COLUMNS)


def tokens_by_level(mixed, metric: str) -> dict[tuple, float]:
    report = records(mixture_report(mixed))
    return {(row["margin"], row["level"]): row[f"{metric}_tokens"] for row in report}


def test_all_margins_meet_targets_simultaneously(docs):
    targets = {
        "source": {"big": 4, "a": 4, None: 2, "absent": 50},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {0: 1, 1: 1},
    }
    mixed = mix_to_targets(docs, targets, budget=1_000_000)
    shares = {
        "source": {"big": 0.4, "a": 0.4, "b": 0, None: 0.2},
        "lang": {"en": 0.6, "de": 0.4, None: 0},
        "topic": {"0": 0.5, "1": 0.5},
    }
    target_tokens = {
        (m, level): 1e6 * share for m in shares for level, share in shares[m].items()
    }
    assert tokens_by_level(mixed, "expected") == pytest.approx(target_tokens, rel=1e-3)
    assert tokens_by_level(mixed, "selected") == pytest.approx(target_tokens, rel=0.08)


def test_margins_without_targets_are_smoothed(docs):
    mixed = mix_to_targets(docs, exponent=0.5)
    available, expected = (
        tokens_by_level(mixed, metric) for metric in ("available", "expected")
    )
    for margin in ("source", "lang", "topic"):
        scales = [
            expected[key] / available[key] ** 0.5
            for key in available
            if key[0] == margin
        ]
        assert scales == pytest.approx([scales[0]] * len(scales), rel=1e-3)
    assert all(
        0 < row[0] <= 1
        for row in collect_sorted_rows(mixed.select("probability").distinct())
    )


def test_rare_categories_do_not_shrink_mixture(spark, docs):
    rare_rows = [(-n, f"site{n}", "en", 0, n) for n in range(1, 50)] + [
        (-50, "a", "xx", 9, 1)
    ]
    baseline = dict(collect_sorted_rows(mix_to_targets(docs), "doc_id", "probability"))
    mixed = mix_to_targets(docs.union(spark.createDataFrame(rare_rows, COLUMNS)))
    actual = dict(collect_sorted_rows(mixed, "doc_id", "probability"))
    assert {doc_id: actual[doc_id] for doc_id in baseline} == pytest.approx(
        baseline, rel=0.01
    )
    assert all(0.3 < actual[doc_id] <= 1 for doc_id, *_ in rare_rows)


def test_many_small_sources_are_still_upweighted(spark):
    rows = [(n, f"site{n}", "en", 0, 10) for n in range(1_000)] + [
        (-1, "big", "en", 0, 100_000)
    ]
    mixed = mix_to_targets(spark.createDataFrame(rows, COLUMNS), exponent=0.5)
    actual = dict(collect_sorted_rows(mixed, "doc_id", "probability"))
    assert [actual[-1], actual[0]] == pytest.approx([0.008, 0.8])


def test_join_based_raking_matches_closed_form_for_independent_margins(spark):
    rows = [(0, "a", "en", 0, 600), (1, "a", "de", 0, 200), (2, "b", "en", 0, 300)]
    rows += [(3, "b", "de", 0, 100), (4, "b", "de", 0, None), (5, "b", "de", 0, -7)]
    df = spark.createDataFrame(rows, COLUMNS)
    options = {"budget": 200, "margins": ["source", "lang"], "exponent": 0}
    with settings(spark, {"spark.viewtide.broadcastBytes": -1}):
        join_result = mix_to_targets(df, **options).toArrow()
    probabilities = [
        row[1] for row in collect_sorted_rows(join_result, "doc_id", "probability")
    ]
    assert probabilities == pytest.approx([50 / 600, 50 / 200, 50 / 300, 0.5, 0.5, 0.5])
    assert_same_rows(mix_to_targets(df, **options), join_result)


def test_reports_infeasible_targets(docs, caplog):
    mixed = mix_to_targets(docs, budget=1e12)
    assert collect_sorted_rows(mixed.select("probability", "selected").distinct()) == [
        (1.0, True)
    ]
    assert "cannot meet the targets" in caplog.text
    with pytest.raises(ValueError, match="no margin"):
        mix_to_targets(docs, {"color": {"red": 1}})


def test_topics_cluster_by_subject_not_language(spark):
    rng = random.Random(1)

    def generate_text(subject: int, lang: str) -> str:
        prefixes = [f"subject{subject}"] * 40 + [f"speech{lang}"] * 120
        return " ".join(f"{prefix}{rng.randrange(12)}" for prefix in prefixes)

    rows = [
        (n % 2, lang, generate_text(n % 2, lang))
        for n in range(100)
        for lang in ("en", "de", None)
    ]
    df = spark.createDataFrame(rows, "subject int, lang string, text string")
    topics_df = with_topics(
        df.withColumn("sketch", word_sketch(F.col("text"))), topics=2
    )
    pair_counts = Counter(collect_sorted_rows(topics_df, "subject", "topic"))
    assert (
        list(pair_counts.values()) == [150, 150]
        and len({topic for _, topic in pair_counts}) == 2
    )
