"""Test the quality classifier on held-out rows and against a brute-force k-NN reference."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_dataframe,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows
from viewtide.llm import classifier, jobs


def make_labelled_texts(count: int) -> list[str]:
    """Generate texts, corrupting every fifth one to make it low quality."""
    rng = random.Random(count)
    texts = [generate_prose(rng, rng.randint(30, 200)) for _ in range(count)]
    return [
        text if n % 5 else text.upper().replace(" ", "?? ")
        for n, text in enumerate(texts)
    ]


def fit(spark, texts, labels, **options) -> classifier.NeighborModel:
    labels_df = spark.createDataFrame(labels, "doc_id bigint, label int")
    return classifier.fit_neighbor_model(
        make_dataframe(spark, documents(texts)), labels_df, **options
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scored = index_by_id(jobs.classify_quality(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    labels = index_by_id(jobs.read_corpus(spark, sample_dir, "labels"))
    for quality in (0, 1):
        held_out = [
            n
            for n in labels
            if scored[n]["held_out"] and labels[n]["quality"] == quality
        ]
        assert np.mean([scored[n]["predicted"] == quality for n in held_out]) >= 0.9


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, tmp_path_factory):
    docs = documents(make_labelled_texts(80))

    def classify(rows: list[dict], flip_held_out: bool):
        flipped = [flip_held_out and zlib.crc32(b"%d" % n) % 5 == 0 for n in range(80)]
        labels = [
            {"doc_id": n, "quality": int(bool(n % 5) != flipped[n])} for n in range(80)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return jobs.classify_quality(spark, corpus_dir)

    modified_docs = [doc | {"lang": "xx", "source": "elsewhere"} for doc in docs]
    assert_same_rows(classify(docs, False), classify(modified_docs, True))


def test_scores_match_brute_force_weighted_vote(spark):
    texts = make_labelled_texts(300)
    rng = random.Random(0)
    model = fit(
        spark, texts, [(n, rng.getrandbits(1)) for n in range(200)], max_examples=150
    )
    assert len(model.labels) == 150
    actual = index_by_id(
        classifier.score_quality(
            make_dataframe(spark, documents(texts)), model, neighbors=7
        )
    )
    for doc_id, vector in enumerate(classifier.embed_texts(pa.array(texts), model)):
        nearest = sorted(zip(model.vectors @ vector, model.labels))[-7:]
        similarities, labels = np.array(nearest).T
        expected = np.average(
            labels, weights=similarities**classifier.SIMILARITY_EXPONENT
        )
        assert actual[doc_id]["score"] == pytest.approx(expected, abs=1e-8)


def test_includes_tied_neighbors_and_ignores_invalid_labels(spark):
    labels = [
        (0, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, None),
        (5, 0),
        (None, 0),
        (99, 0),
    ]
    model = fit(spark, ["the same words"] * 5 + [None], labels)
    docs = make_dataframe(spark, documents(["the same words", *EDGE_CASE_TEXTS]))
    actual = index_by_id(classifier.score_quality(docs, model, neighbors=1))
    assert [actual[doc_id]["score"] for doc_id in range(4)] == [0.75, 0, 0, 0]
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_empty_training_set_gives_neutral_score_to_non_empty_text(spark):
    docs = make_dataframe(spark, documents(["some words", ""]))
    actual = index_by_id(classifier.score_quality(docs, fit(spark, [], [])))
    assert (actual[0]["score"], actual[1]["score"]) == (0.5, 0)
