import math

import numpy as np
import pytest

from quayside.llm import search
from quayside.llm.arrays import Ragged
from quayside.llm.search import quantize_vectors, top_k
from tests.llm.corpora import with_clashing_columns


def make_vectors(spark, rows):
    return quantize_vectors(
        with_clashing_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )


def brute_force_top_k(rows, is_query, k):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in (row for row in quantized if is_query(row[0])):
        scored = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        )


@pytest.mark.parametrize(
    "width, scale, rows_per_block", [(64, 0.1, 5_000), (19, 0.005, 100), (3, 1e6, 700)]
)
def test_top_k_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, width, scale, rows_per_block
):
    rng = np.random.default_rng(width)
    matrix = rng.normal(0, scale, (2_400, width))
    matrix[::3] = matrix[1] * 1.5
    matrix[40] = 0
    rows = [
        (int(vec_id), matrix[vec_id].tolist())
        for vec_id in rng.permutation(len(matrix))
    ]
    candidates = make_vectors(spark, rows)
    neighbours = top_k(
        candidates.where("vec_id % 20 = 0"), candidates, 5, rows_per_block
    )
    assert sorted(neighbours.collect()) == sorted(
        brute_force_top_k(rows, lambda vec_id: vec_id % 20 == 0, 5)
    )


def test_pruning_skips_most_pairs_and_keeps_top_k():
    matrix = np.random.default_rng(0).integers(-50, 50, (1_000, 64))
    blocks, bounds = search._to_vertical_layout(
        Ragged.of_sizes(matrix.ravel(), [64] * 1_000), 64
    )
    exact_scores = matrix[:10] @ matrix.T
    fifth_best = np.sort(exact_scores)[:, -5]
    rows, columns, scores = search._prune_and_score(
        blocks[:, :, :10], bounds[:, :10], blocks, bounds, fifth_best
    )
    assert list(scores) == list(exact_scores[rows, columns])
    assert np.sum(scores >= fifth_best[rows]) == np.sum(
        exact_scores >= fifth_best[:, None]
    )
    assert len(scores) < exact_scores.size / 10


def test_top_k_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
        [1e30],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, []),
        (2, [-0.001]),
        (3, [0.0, 1.0, 9.0]),
        (3, [0.0, 1.0, 9.0]),
        (None, [5.0]),
    ]
    candidates = make_vectors(spark, rows + list(enumerate(invalid_vectors, start=10)))
    neighbours = (
        top_k(candidates.where("vec_id % 10 = 0"), candidates, 5)
        .orderBy("rank")
        .collect()
    )
    assert neighbours == [
        (0, 1, 1, 0),
        (0, 2, 2, -256),
        (0, 3, 3, -256),
        (0, 4, 3, -256),
    ]


def test_top_k_returns_no_rows_for_empty_inputs_or_self_match(spark):
    single = make_vectors(spark, [(0, [1.0])])
    empty = make_vectors(spark, [])
    assert [
        top_k(*dfs, 5).count()
        for dfs in [(single, empty), (empty, single), (empty, empty), (single, single)]
    ] == [0] * 4
