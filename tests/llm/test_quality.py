import random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.quality import (
    extract_features,
    filter_by_quality_score,
    train_quality_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_text

LABEL_SCHEMA = "doc_id long, label int"


def corrupt_text(rng, text):
    """Apply a random corruption to produce a low-quality example."""
    words = text.split()
    variants = [
        " ## ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        f"{rng.random()} " * len(words),
    ]
    return rng.choice(variants)


def make_labelled_texts(rng, count):
    labels = [int(i % 4 > 0) for i in range(count)]
    texts = [random_text(rng, rng.randint(20, 200)) for _ in labels]
    return [
        text if label else corrupt_text(rng, text) for text, label in zip(texts, labels)
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(random.Random(1), 200)
    return train_quality_model(
        make_documents(spark, texts),
        spark.createDataFrame(enumerate(labels), LABEL_SCHEMA),
    )


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in make_documents(spark, texts).select(model.score("text")).collect()
    ]


def test_classifies_unseen_texts_accurately(spark, model, rng):
    texts, labels = make_labelled_texts(rng, 200)
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.5) == labels) >= 0.98
    )


def test_score_is_softmax_of_mean_embedding_regardless_of_batch(spark, model, rng):
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 50)]
    expected = []
    for text in texts:
        buckets = np.concatenate(
            [
                features.values
                for features in extract_features(pa.array([text], pa.string()))
            ]
        )
        exp_logits = np.exp(
            model.output @ model.embeddings[buckets].mean(axis=0, dtype=np.float64)
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    actual = score_texts(spark, model, texts)
    assert actual == pytest.approx(expected, abs=1e-4)
    assert actual[0] == actual[1]


def test_long_texts_are_scored_without_truncation(spark, model, rng):
    prefix = random_text(rng, 5_000)
    clean_score, corrupted_score = score_texts(
        spark, model, [prefix, prefix + " ## ".join(random_text(rng, 50_000).split())]
    )
    assert corrupted_score < 0.3 < clean_score


def test_filter_preserves_columns_and_duplicate_rows(spark, model, rng):
    clean_text = random_text(rng, 80)
    docs = make_documents(
        spark, [clean_text, clean_text, clean_text, "BUY!! " * 40], ids=[1, 1, None, 2]
    )
    filtered = filter_by_quality_score(docs, model, 0.3)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.collect()] == [1, 1, None]


def test_empty_training_set_gives_neutral_scores(spark):
    untrained = train_quality_model(
        make_documents(spark, []), spark.createDataFrame([(1, None)], LABEL_SCHEMA)
    )
    assert score_texts(spark, untrained, EDGE_CASE_TEXTS) == [0.5] * len(
        EDGE_CASE_TEXTS
    )
    assert score_texts(spark, untrained, []) == []
