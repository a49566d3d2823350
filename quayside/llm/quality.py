"""Score document quality with supervised subword embeddings.

A text is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a softmax
layer classifies that mean (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). The model
is fitted on a bounded sample. Scoring takes a single pass over the full texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from quayside.llm.arrays import Ragged, chunk_batches, concat_ranges
from quayside.llm.training import sample_labelled_docs
from quayside.llm.words import shingles, word_hashes

HASH_BITS = 18
LONGEST_NGRAM = 3

# Special feature buckets. Every text includes the first, so the mean is defined even for an empty text.
_END_OF_TEXT, _REPEATED_WORD = 0, 1
# Gives a word repetition the same weight as all other features of a typical word combined.
_FEATURES_PER_WORD = 20
_MULTIPLIER = np.uint32(0x9E3779B1)
_BAG_ENTRY = np.dtype([("bucket", np.uint32), ("share", np.float32)])


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text is high quality. Null text is scored as an empty string."""
        # Averaging commutes with the output layer, so tasks need only one number per bucket: 1 MB in total.
        margins = self.embeddings @ (self.output[1] - self.output[0])

        def predict_proba(texts: pa.Array) -> np.ndarray:
            feature_groups = list(extract_features(texts))
            margin_sum = sum(
                group.sums(margins.take(group.values)) for group in feature_groups
            )
            return 0.5 + 0.5 * np.tanh(
                margin_sum / sum(group.sizes for group in feature_groups) / 2
            )

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [
                predict_proba(chunk["text"])
                for chunk in chunk_batches([pa.record_batch({"text": texts})])
            ]
            return pa.array(np.concatenate([[], *scores]))

        return quality_score(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 * 2**20,
    dimensions: int = 8,
    steps: int = 20_000,
    learning_rate: float = 0.2,
) -> QualityModel:
    """Fit the model by stochastic gradient descent. ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad.

    At most ``max_rows`` labelled documents and ``max_bytes`` of text are collected to the driver. Training stops after
    ``steps`` updates or 20 epochs, whichever comes first. With no labelled documents, every text scores 0.5.
    """
    bags, targets = _build_training_examples(
        sample_labelled_docs(docs, labels, max_rows, max_bytes).toArrow()
    )
    pa.default_memory_pool().release_unused()

    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**HASH_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    example_order = np.concatenate([rng.permutation(len(targets)) for _ in range(20)])[
        :steps
    ]
    for step, example in enumerate(example_order):
        bag = bags.values[bags.offsets[example] : bags.offsets[example + 1]]
        buckets = bag["bucket"]
        weights = bag["share"].copy()
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(output @ hidden)
        error[targets[example]] -= 1
        error *= learning_rate * (1 - step / len(example_order))
        # Scale the update so the mean embedding changes by the same amount regardless of text length.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), error @ output
        )
        output -= np.outer(error, hidden) / (1 + hidden @ hidden)
    return QualityModel(embeddings, output)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving all columns. Rows are scored independently."""
    return docs.where(model.score("text") >= threshold)


def extract_features(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the hash buckets of each text's features, one feature group at a time."""
    yield Ragged(
        np.full(len(texts), _END_OF_TEXT, np.uint32), np.arange(len(texts) + 1)
    )
    words = word_hashes(texts)
    yield Ragged(_bucket(words.values), words.offsets)
    bigrams = shingles(words, 2)
    yield Ragged(_bucket(bigrams.values), bigrams.offsets)
    yield from _character_ngrams(texts)

    # All bigrams of identical words also share one bucket, so repetition is detected even for unseen words.
    starts = concat_ranges(words.offsets[:-1], bigrams.sizes)
    repeats = (
        bigrams.where(words.values[starts] == words.values[starts + 1]).sizes
        * _FEATURES_PER_WORD
    )
    yield Ragged.of_sizes(np.full(repeats.sum(), _REPEATED_WORD, np.uint32), repeats)


def _character_ngrams(texts: pa.Array) -> Iterator[Ragged]:
    """For each n, yield the bucket of the n-gram ending at each character. Space padding separates adjacent texts."""
    padded = [(text or "") + " " * LONGEST_NGRAM for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    sizes = np.array([len(text) for text in padded])
    hashes = np.zeros_like(code_points)
    for _ in range(LONGEST_NGRAM):
        hashes = (np.roll(hashes, 1) ^ code_points) * _MULTIPLIER
        yield Ragged.of_sizes(hashes >> (32 - HASH_BITS), sizes)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - HASH_BITS)).astype(np.uint32)


def _build_training_examples(sample: pa.Table) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct feature buckets with their relative frequencies, and its class label."""
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    # Use a single buffer: unlike thousands of small arrays, its memory is released to the OS after training.
    entries, sizes = bytearray(), []
    for chunk in chunk_batches(sample.to_batches()):
        for features in zip(
            *(group.lists() for group in extract_features(chunk["text"])), strict=True
        ):
            buckets, counts = np.unique(np.concatenate(features), return_counts=True)
            entries += np.rec.fromarrays(
                [buckets, counts / counts.sum()], _BAG_ENTRY
            ).tobytes()
            sizes.append(len(buckets))
    return Ragged.of_sizes(np.frombuffer(entries, _BAG_ENTRY), sizes), (
        sample["label"].to_numpy() > 0
    ).astype(int)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
