"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
The weights depend on its context bucket: the longest context seen in training and that context's frequency, binned
by powers of two. They are fitted by expectation-maximisation (EM) on a tuning split of the training documents, whose
own counts are excluded during fitting (Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from
Sparse Data", 1980). Scoring then uses the counts of all training documents. No n-gram is pruned.

The counts are as large as the corpus, so they are never collected to the driver. Documents are tokenized into blocks
of a few megabytes. Each block's distinct n-grams and local counts are shuffled by hash range as lookup requests, and
each range responds with the global counts in request order. Even a very frequent n-gram is therefore sent only once
per block, and the number of ranges scales with the corpus. Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    log,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.arrays import GOLDEN_GAMMA, Ragged, chunk_batches, mix64
from quayside.llm.tables import TempTables, shuffle_partitions, materialize
from quayside.llm.words import word_hashes

# Additive smoothing constant for the unigram model behind ``base_score``.
BASE_SMOOTHING = 0.1
TOKENS_PER_RANGE = 1_000_000

# Document roles. The training set consists of both the retained and the tuning documents.
_RETAINED, _TUNING, _HELD_OUT = 0, 1, 2
_END, _BEGINNING = 0, 1
_BLOCK_BYTES = 10 * 2**20
_OCTAVES = 64
_MAX_ITERATIONS, _TOLERANCE = 40, 1e-3
_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double
"""


class _Totals(NamedTuple):
    tokens: int
    distinct_tokens: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    tuning: Column | None = None,
    tokens_per_range: int = TOKENS_PER_RANGE,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null or empty text has
    only the end token. Rows are not deduplicated by id. ``tuning`` selects the training rows used to fit the weights.
    It defaults to a 10% split by text hash, which keeps identical texts together.

    Returns ``doc_id, held_out, n_tokens``, ``n_known`` (the number of in-vocabulary tokens), ``train_tokens``, and two
    log10 probabilities of the text: ``base_score`` from add-0.1 unigrams and ``score`` from the interpolated model.
    Both treat all out-of-vocabulary words as one token. With no training rows, that is the only token, and both
    scores are 0.
    """
    spark = docs.sparkSession
    tuning = xxhash64("text") % 10 == 0 if tuning is None else tuning
    role = when(~held_out, when(tuning, _TUNING).otherwise(_RETAINED)).otherwise(
        _HELD_OUT
    )
    with TempTables(spark, "language-model") as temp:
        blocks = temp.store(
            _build_token_blocks(
                docs.select(docs["doc_id"].cast("long"), "text", role.alias("role"))
            )
        )
        token_counts = dict.fromkeys(range(3), 0) | dict(
            blocks.groupBy("role").sum("n_tokens").collect()
        )
        n_ranges = max(
            shuffle_partitions(spark), sum(token_counts.values()) // tokens_per_range
        )
        by_order = [
            temp.store(_ngram_counts(blocks, n, n_ranges)) for n in range(1, order + 1)
        ]
        counts_df = reduce(DataFrame.union, by_order)

        vocab_sizes = (
            by_order[0]
            .agg(
                *(
                    zeroifnull(F.sum(name))
                    for name in ("n_in_retained", "n_in_training")
                )
            )
            .first()
        )
        retained = _Totals(token_counts[_RETAINED], vocab_sizes[0])
        training = _Totals(
            token_counts[_RETAINED] + token_counts[_TUNING], vocab_sizes[1]
        )
        weights = _fit_weights(
            temp.store(_tuning_events(blocks, counts_df, order, retained)), order
        )
        return materialize(
            _score_blocks(blocks, counts_df.drop("retained"), order, training, weights),
            "language-model-scores",
        )


def _build_token_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize documents into blocks. Each row holds the dictionary-encoded tokens of many documents of one role."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _BLOCK_BYTES):
            for role in chunk["role"].unique().to_pylist():
                role_docs = chunk.filter(pc.equal(chunk["role"], role))
                words = word_hashes(pc.ascii_lower(role_docs["text"]))
                tokens = pa.array(
                    np.insert(words.values, words.offsets[1:], _END)
                ).dictionary_encode()
                block = {
                    "role": role,
                    "n_tokens": len(tokens),
                    "sizes": _pack(words.sizes + 1),
                    "vocabulary": _pack(tokens.dictionary.to_numpy()),
                    "tokens": _pack(tokens.indices.to_numpy()),
                }
                doc_ids = pa.ListArray.from_arrays(
                    [0, role_docs.num_rows], role_docs["doc_id"]
                )
                yield pa.RecordBatch.from_pylist([block]).append_column(
                    "doc_ids", doc_ids
                )

    schema = "role long, n_tokens long, sizes binary, vocabulary binary, tokens binary, doc_ids array<long>"
    return texts.mapInArrow(tokenize, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _ngram_counts(blocks: DataFrame, n: int, n_ranges: int) -> DataFrame:
    """Return global ``training`` n-gram counts per block and hash range, plus ``retained`` counts for tuning blocks."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            keys, counts = np.unique(
                next(islice(_ngrams(_decode_tokens(block)), n - 1, None)),
                return_counts=True,
            )
            hash_range = (keys >> 32) * n_ranges >> 32
            boundaries = np.flatnonzero(np.diff(hash_range)) + 1
            requests = {
                "hash_range": hash_range[[0, *boundaries]].astype(np.int64),
                "block": np.full(len(boundaries) + 1, block["block"]),
                "role": np.full(len(boundaries) + 1, block["role"]),
                "first_key": keys[[0, *boundaries]].view(np.int64),
                "key_steps": [
                    _pack(np.diff(part, prepend=part[0]))
                    for part in np.split(keys, boundaries)
                ],
                "counts": [_pack(part) for part in np.split(counts, boundaries)],
            }
            yield pa.record_batch(requests)

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        deltas, counts = (
            [_unpack(blob) for blob in requests[name].to_pylist()]
            for name in ("key_steps", "counts")
        )
        first_keys = requests["first_key"].to_numpy().view(np.uint64)
        roles = requests["role"].to_numpy()
        keys = np.concatenate(
            [
                first + np.cumsum(part)
                for first, part in zip(first_keys, deltas, strict=True)
            ]
        )
        key_ids = Ragged.of_sizes(
            pa.array(keys).dictionary_encode().indices.to_numpy(),
            [len(part) for part in deltas],
        )
        counts = np.concatenate(counts)
        role = np.repeat(roles, key_ids.sizes)
        training = np.bincount(key_ids.values, counts * (role != _HELD_OUT))
        retained = np.bincount(key_ids.values, counts * (role == _RETAINED))
        is_first = np.arange(len(roles)) == 0
        responses = {
            "training": [_pack(training[part]) for part in key_ids.lists()],
            "retained": [
                _pack(retained[part]) if role == _TUNING else b""
                for part, role in zip(key_ids.lists(), roles)
            ],
            "n_in_training": is_first * np.count_nonzero(training),
            "n_in_retained": is_first * np.count_nonzero(retained),
        }
        return pa.table(
            {name: requests[name] for name in ("hash_range", "block", "role")}
            | responses
        )

    key_schema = "hash_range long, block long, role long"
    requests = blocks.drop("doc_ids").mapInArrow(
        build_requests, f"{key_schema}, first_key long, key_steps binary, counts binary"
    )
    schema = f"{key_schema}, training binary, retained binary, n_in_training long, n_in_retained long"
    return (
        requests.groupBy("hash_range")
        .applyInArrow(aggregate_counts, schema)
        .withColumn("n", lit(n))
    )


def _tuning_events(
    blocks: DataFrame, counts_df: DataFrame, order: int, retained: _Totals
) -> DataFrame:
    """Return each tuning token's context ``bucket`` and estimates ``p0, p1, ...``, based on the retained counts."""

    def build_events(block: dict, block_counts: pa.Table) -> pa.Table:
        tokens = _decode_tokens(block)
        buckets, estimates = _estimate_probabilities(
            tokens,
            _lookup_ngram_counts(tokens, block_counts, "retained", order),
            retained,
        )
        return pa.table(
            {"bucket": buckets}
            | {f"p{n}": row.astype(np.float32) for n, row in enumerate(estimates)}
        )

    is_tuning = col("role") == _TUNING
    schema = ", ".join(["bucket long", *(f"p{n} float" for n in range(order + 1))])
    return _apply_per_block(
        blocks.where(is_tuning),
        counts_df.where(is_tuning).drop("training"),
        build_events,
        schema,
    )


def _fit_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit mixture weights by bucket and order with EM. Each iteration is one aggregation returning a row per bucket."""
    expected_counts = np.zeros(((order + 1) * _OCTAVES, order + 1))
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        weights = _maximization_step(expected_counts)
        # Serialize each order's weights as JSON so they form a single literal in the query plan.
        arrays = [
            from_json(lit(str(column.tolist())), "array<double>")
            for column in weights.T
        ]
        terms = [
            get(array, col("bucket").cast("int")) * col(f"p{n}")
            for n, array in enumerate(arrays)
        ]
        mixture = reduce(lambda acc, term: acc + term, terms)
        sums = (
            events.groupBy("bucket")
            .agg(F.sum(log(mixture)), *(F.sum(term / mixture) for term in terms))
            .collect()
        )
        for bucket, _, *responsibilities in sums:
            expected_counts[bucket] = responsibilities
        previous = log_likelihood
        log_likelihood = sum(row[1] for row in sums) / max(expected_counts.sum(), 1)
        if log_likelihood - previous < _TOLERANCE:
            break
    return _maximization_step(expected_counts)


def _maximization_step(expected_counts: np.ndarray) -> np.ndarray:
    """Normalize expected counts into weights, smoothing sparse buckets toward those with the same context length."""
    by_context = expected_counts.reshape(-1, _OCTAVES, expected_counts.shape[1])
    # Orders beyond the longest known context have no estimate, so they get zero weight.
    pooled = by_context.sum(axis=1) + np.tri(expected_counts.shape[1])
    smoothed = (
        by_context + (pooled / pooled.sum(axis=1, keepdims=True))[:, None]
    ).reshape(expected_counts.shape)
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _score_blocks(
    blocks: DataFrame,
    counts_df: DataFrame,
    order: int,
    training: _Totals,
    weights: np.ndarray,
) -> DataFrame:
    def score_block(block: dict, block_counts: pa.Table) -> pa.Table:
        tokens = _decode_tokens(block)
        counts = _lookup_ngram_counts(tokens, block_counts, "training", order)
        buckets, estimates = _estimate_probabilities(tokens, counts, training)
        mixture = sum(
            weights[:, n].take(buckets) * estimate
            for n, estimate in enumerate(estimates)
        )
        base_probs = (counts[0] + BASE_SMOOTHING) / (
            training.tokens + BASE_SMOOTHING * (training.distinct_tokens + 1)
        )
        columns = {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": np.full(len(tokens.sizes), block["role"] == _HELD_OUT),
            "n_tokens": tokens.sizes,
            "n_known": tokens.sums(counts[0] > 0).astype(np.int64),
            "train_tokens": np.full(len(tokens.sizes), training.tokens),
            "base_score": tokens.sums(np.log10(base_probs)),
            "score": tokens.sums(np.log10(mixture)),
        }
        return pa.table(columns)

    return _apply_per_block(blocks, counts_df, score_block, _SCORES_SCHEMA)


def _apply_per_block(
    blocks: DataFrame,
    counts_df: DataFrame,
    func: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def apply(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return func(block.to_pylist()[0], block_counts.sort_by("hash_range"))

    return (
        blocks.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(apply, schema)
    )


def _decode_tokens(block: dict) -> Ragged:
    indices = _unpack(block["tokens"]).view(np.int64)
    return Ragged.of_sizes(
        _unpack(block["vocabulary"])[indices], _unpack(block["sizes"])
    )


def _ngrams(tokens: Ragged) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n = 1, 2, ..."""
    keys = tokens.values
    while True:
        yield keys
        keys = mix64(
            _lag_values(tokens, keys, _BEGINNING) * GOLDEN_GAMMA + tokens.values
        )


def _lag_values(tokens: Ragged, values: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[tokens.offsets[:-1]] = fill_value
    return shifted


def _lookup_ngram_counts(
    tokens: Ragged, block_counts: pa.Table, column: str, order: int
) -> list[np.ndarray]:
    """For each n, look up the count of the n-gram ending at each token. ``block_counts`` must be in hash order."""
    counts = []
    for n, keys in enumerate(islice(_ngrams(tokens), order), start=1):
        blobs = block_counts[column].filter(pc.equal(block_counts["n"], n)).to_pylist()
        counts.append(
            np.concatenate([_unpack(blob) for blob in blobs])[
                np.unique(keys, return_inverse=True)[1]
            ]
        )
    return counts


def _estimate_probabilities(
    tokens: Ragged, counts: list[np.ndarray], totals: _Totals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's context bucket and its uniform, unigram, bigram, ... probability estimates."""
    buckets = np.zeros(len(tokens.values), np.int64)
    estimates = [np.full(len(buckets), 1 / (totals.distinct_tokens + 1))]
    # The context is the (n-1)-gram ending at the previous token. The document-start count equals the end-token count.
    context_counts = np.full(len(buckets), totals.tokens)
    n_documents = counts[0][-1]
    for n, count in enumerate(counts, start=1):
        estimates.append(count / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0, n * _OCTAVES + np.frexp(context_counts)[1] - 1, buckets
        )
        context_counts = _lag_values(tokens, count, n_documents)
    return buckets, estimates


def _pack(values: np.ndarray) -> bytes:
    """Compress unsigned 64-bit integers with a byte shuffle and Zstandard, dropping unused high-order bytes."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()
