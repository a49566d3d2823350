import random

import numpy as np
import pytest

from quayside.llm.toxicity import train_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_text

LABEL_SCHEMA = "doc_id long, label int"


def make_labelled_texts(rng, count):
    """Generate texts and labels. Toxic texts contain inflections of two made-up insults."""
    labels = [int(i % 4 == 0) for i in range(count)]
    insults = [
        [
            rng.choice(["gnarf", "schlumb"]) + random_text(rng, 1)
            for _ in range(3 * label)
        ]
        for label in labels
    ]
    return [
        " ".join([random_text(rng, rng.randint(5, 150)), *words, random_text(rng, 5)])
        for words in insults
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(random.Random(1), 400)
    labels_df = spark.createDataFrame(
        [*enumerate(labels + [0] * len(EDGE_CASE_TEXTS)), (None, 1), (1, None)],
        LABEL_SCHEMA,
    )
    return train_toxicity_model(
        make_documents(spark, texts + EDGE_CASE_TEXTS), labels_df, trees=4
    )


def score_texts(spark, model, texts, ids=None):
    return [
        row.score for row in model.score(make_documents(spark, texts, ids)).collect()
    ]


def test_unseen_texts_get_calibrated_scores(spark, model, rng):
    texts, labels = make_labelled_texts(rng, 300)
    assert np.mean((np.array(score_texts(spark, model, texts)) - labels) ** 2) < 0.01
    assert np.all(np.diff(model.calibration.predictions.toArray()) >= 0)


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model, rng):
    clean_text = random_text(rng, 20_000)
    scores = score_texts(
        spark, model, [clean_text, f"{clean_text} GN4RFish, gn@rfy $chlumbest"]
    )
    assert scores[0] < 0.5 <= scores[1]


def test_edge_case_rows_are_scored_independently(spark, model):
    scores = score_texts(
        spark, model, EDGE_CASE_TEXTS * 2, ids=[1, None] * len(EDGE_CASE_TEXTS)
    )
    assert scores == scores[: len(EDGE_CASE_TEXTS)] * 2 and scores[0] == scores[1]
    assert all(0 <= score < 0.5 for score in scores)
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize("n_clean", [0, 20])
def test_model_trained_without_toxic_examples_flags_nothing(spark, rng, n_clean):
    docs = make_documents(spark, [random_text(rng, 20) for _ in range(n_clean)])
    untrained = train_toxicity_model(
        docs,
        spark.createDataFrame([(i, 0) for i in range(n_clean)], LABEL_SCHEMA),
        trees=2,
    )
    assert max(score_texts(spark, untrained, EDGE_CASE_TEXTS)) < 0.5
