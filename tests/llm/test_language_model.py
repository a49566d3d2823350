import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quayside.llm.language_model import score_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_text


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), "end"]


def token_contexts(text, order):
    """Pair each token with its n-gram contexts, ordered from empty to longest."""
    padded = ["beginning"] * order + tokens(text)
    return [
        (padded[i], [tuple(padded[i - n : i]) for n in range(order)])
        for i in range(order, len(padded))
    ]


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts, order):
        self.order = order
        events = [event for text in texts for event in token_contexts(text, order)]
        ngrams = [
            (context, token) for token, contexts in events for context in contexts
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(context for context, _ in ngrams)
        self.vocabulary = len({token for _, token in ngrams})

    def events(self, text):
        for token, contexts in token_contexts(text, self.order):
            context_counts = [
                self.contexts[context] for context in contexts if self.contexts[context]
            ]
            estimates = [
                self.ngrams[context, token] / max(self.contexts[context], 1)
                for context in contexts
            ]
            yield (len(context_counts), context_counts[-1].bit_length()), np.array(
                [1 / (self.vocabulary + 1), *estimates]
            )


def fit_reference_weights(events, order):
    def m_step(expected_counts):
        def estimate_weights(bucket):
            pooled = sum(
                counts
                for other_bucket, counts in expected_counts.items()
                if other_bucket[0] == bucket[0]
            )
            pooled = pooled + (np.arange(order + 1) <= bucket[0])
            smoothed = expected_counts.get(bucket, 0) + pooled / pooled.sum()
            return smoothed / smoothed.sum()

        return {
            (depth, bits): estimate_weights((depth, bits))
            for depth in range(1, order + 1)
            for bits in range(1, 30)
        }

    expected_counts, prev_log_likelihood = {}, -math.inf
    while True:
        weights, expected_counts, log_likelihood = (
            m_step(expected_counts),
            defaultdict(int),
            0.0,
        )
        for bucket, estimates in events:
            weighted_probs = weights[bucket] * estimates
            expected_counts[bucket] += weighted_probs / weighted_probs.sum()
            log_likelihood += math.log(weighted_probs.sum()) / len(events)
        if log_likelihood - prev_log_likelihood < 1e-3:
            return m_step(expected_counts)
        prev_log_likelihood = log_likelihood


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, rng, order):
    phrases = [random_text(rng, rng.randint(1, 4)) for _ in range(300)]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randint(1, 30))) for _ in range(90)
    ] + EDGE_CASE_TEXTS[:-1] * 3
    is_held_out = col("doc_id") % 5 == 0
    is_tuning = col("doc_id") % 5 == 1
    rows = sorted(
        score_documents(
            make_documents(spark, texts),
            is_held_out,
            order,
            is_tuning,
            tokens_per_range=500,
        ).collect()
    )

    full_model = ReferenceModel(
        [text for i, text in enumerate(texts) if i % 5 > 0], order
    )
    tuning_model = ReferenceModel(
        [text for i, text in enumerate(texts) if i % 5 > 1], order
    )
    weights = fit_reference_weights(
        [event for text in texts[1::5] for event in tuning_model.events(text)], order
    )
    n_train_tokens = full_model.contexts[()]
    for row, text in zip(rows, texts, strict=True):
        counts = [full_model.ngrams[(), token] for token in tokens(text)]
        base_score = sum(
            math.log10(
                (count + 0.1) / (n_train_tokens + 0.1 * (full_model.vocabulary + 1))
            )
            for count in counts
        )
        score = sum(
            math.log10(weights[bucket] @ estimates)
            for bucket, estimates in full_model.events(text)
        )
        assert row[1:5] == (
            row.doc_id % 5 == 0,
            len(counts),
            np.count_nonzero(counts),
            n_train_tokens,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-5
        )
    assert sum(row.score for row in rows if row.held_out) > 0.8 * sum(
        row.base_score for row in rows if row.held_out
    )


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    docs = make_documents(
        spark, [EDGE_CASE_TEXTS[-1], EDGE_CASE_TEXTS[-1], "again new"], ids=[1, 1, None]
    )
    rows = score_documents(docs, col("doc_id") == 0).orderBy("doc_id").collect()
    assert [row[:5] for row in rows] == [
        (None, True, 3, 2, 40_002),
        *[(1, False, 20_001, 20_001, 40_002)] * 2,
    ]
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("texts", [[], ["nothing is known"]])
def test_empty_training_set(spark, texts):
    assert score_documents(make_documents(spark, texts), lit(True)).collect() == [
        (0, True, 4, 0, 0, 0, 0)
    ] * len(texts)
