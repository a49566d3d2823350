"""Exact top-k search by inner product, with branch and bound over a vertical layout.

Queries and candidates are partitioned into blocks, and each task searches one candidate block for one query
block. It stores the candidates in dimension-major order and accumulates their scores a few dimensions at a time.
The remaining dimensions can contribute at most the product of the two vectors' tail norms. Pairs whose upper bound
is below the query's k-th best score are pruned, and the remaining pairs are compacted (de Vries et al., "Efficient
k-NN Search on Vertically Decomposed Data", 2002).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from quayside.llm.arrays import Ragged, concat_ranges

ROWS_PER_BLOCK = 8_192

_DIMENSION_BLOCKS = 8
# Query and candidate batch sizes, chosen so that the partial scores fit in the CPU cache.
_QUERIES_AT_ONCE, _STRIP = 64, 1_024
# Gathering individual pairs costs far more per pair than a dense matrix multiply, so compact only when few remain.
_COMPACT_BELOW = 0.02
_NO_SCORE = np.iinfo(np.int64).min


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component of ``embedding`` to ``floor(scale * x)``.

    Drops vectors that are null, have a null or non-finite component, or are so large that their scores could
    overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    max_sq_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    return vectors.where(max_sq_norm < 9e18).select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products.

    Both inputs are in the format returned by ``quantize_vectors``. Ties go to the smaller ``vec_id``. A query never
    matches its own id, and rows with a null id are ignored. Shorter vectors are zero-padded. Duplicate candidates
    are ranked separately, and queries with the same id share one ranking.
    """
    queries, candidates = (
        df.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>")
        ).dropna()
        for df in (queries, candidates)
    )
    query_blocks, candidate_blocks = (
        df.count() // rows_per_block + 1 for df in (queries, candidates)
    )
    tiled_queries = queries.select(
        col("vec_id").alias("query_id"),
        col("vector").alias("query"),
        _assign_block(query_blocks).alias("query_block"),
        _replicate_to_blocks(candidate_blocks).alias("candidate_block"),
    )
    tiled_candidates = candidates.select(
        "*",
        _replicate_to_blocks(query_blocks).alias("query_block"),
        _assign_block(candidate_blocks).alias("candidate_block"),
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table.sort_by("vec_id"), k)

    tile_keys = ["query_block", "candidate_block"]
    tiles = tiled_queries.groupBy(*tile_keys).cogroup(
        tiled_candidates.groupBy(*tile_keys)
    )
    tile_results = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_block(n_blocks: int) -> Column:
    return pmod(F.hash("vec_id"), lit(n_blocks))


def _replicate_to_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query in a tile. ``candidates`` must be sorted by id."""
    query_ids = queries["query_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    inputs = [
        Ragged.from_arrow(column.combine_chunks())
        for column in (queries["query"], candidates["vector"])
    ]
    n_dims = max(vectors.sizes.max(initial=1) for vectors in inputs)
    (q_vecs, q_norms), (c_vecs, c_norms) = (
        _to_vertical_layout(vectors, n_dims) for vectors in inputs
    )
    # float64 multiplication is fastest, and is exact as long as no sum reaches 2^53.
    if q_norms.max(initial=0) * c_norms.max(initial=0) < 2**52:
        q_vecs = q_vecs.astype(np.float64)
        c_vecs = c_vecs.astype(np.float64)

    scores = np.full((len(query_ids), k), _NO_SCORE)
    ids = np.zeros((len(query_ids), k), np.int64)
    # Candidate batches (strips) start small and double in size to establish a pruning threshold early.
    edges = [
        0,
        *(2**power for power in range(4, _STRIP.bit_length())),
        *range(2 * _STRIP, len(candidate_ids), _STRIP),
    ]
    strips = [
        slice(start, stop)
        for start, stop in zip(edges, [*edges[1:], None])
        if start < len(candidate_ids)
    ]
    for batch_start in range(0, len(query_ids), _QUERIES_AT_ONCE):
        batch = slice(batch_start, batch_start + _QUERIES_AT_ONCE)
        for strip in strips:
            thresholds = scores[batch, -1]
            rows, columns, new_scores = _prune_and_score(
                q_vecs[:, :, batch],
                q_norms[:, batch],
                c_vecs[:, :, strip],
                c_norms[:, strip],
                thresholds,
            )
            new_ids = candidate_ids[strip][columns]
            # Later candidates have higher ids, so they lose ties.
            is_better = (new_scores > thresholds[rows]) & (
                new_ids != query_ids[batch][rows]
            )
            _merge_top_k(
                scores[batch],
                ids[batch],
                rows[is_better],
                new_ids[is_better],
                new_scores[is_better],
            )

    rows, ranks = np.nonzero(scores != _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[rows, ranks],
            "score": scores[rows, ranks],
        }
    )


def _to_vertical_layout(vectors: Ragged, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors indexed by (block, dimension, row) and their tail norms from each block onward, rounded up."""
    dims_per_block = -(-n_dims // _DIMENSION_BLOCKS)
    n_rows = len(vectors.sizes)
    columns = np.zeros((_DIMENSION_BLOCKS * dims_per_block, n_rows), np.int64)
    columns[concat_ranges(0, vectors.sizes), vectors.owners()] = vectors.values
    blocks = columns.reshape(_DIMENSION_BLOCKS, dims_per_block, n_rows)
    sq_norms = np.square(blocks, dtype=np.float64).sum(axis=1)
    tail_norms = np.sqrt(np.cumsum(sq_norms[::-1], axis=0)[::-1])
    return blocks, tail_norms + tail_norms[0] * 1e-6


def _prune_and_score(
    q_vecs: np.ndarray,
    q_norms: np.ndarray,
    c_vecs: np.ndarray,
    c_norms: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and exact score of every pair not pruned by the tail norm bounds."""
    partial, block = q_vecs[0].T @ c_vecs[0], 1
    while True:
        active = (
            partial + np.outer(q_norms[block], c_norms[block]) >= thresholds[:, None]
        )
        if (
            block == _DIMENSION_BLOCKS - 1
            or np.count_nonzero(active) <= _COMPACT_BELOW * active.size
        ):
            break
        partial += q_vecs[block].T @ c_vecs[block]
        block += 1

    rows, columns = np.nonzero(active)
    partial = partial[rows, columns]
    for i in range(block, _DIMENSION_BLOCKS):
        active = partial + q_norms[i, rows] * c_norms[i, columns] >= thresholds[rows]
        rows, columns = rows[active], columns[active]
        partial = partial[active] + np.einsum(
            "dp,dp->p", q_vecs[i][:, rows], c_vecs[i][:, columns]
        )
    return rows, columns, partial.astype(np.int64)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new results into each row's sorted top-k list, in place."""
    n_rows, k = scores.shape
    rows = np.concatenate([np.repeat(np.arange(n_rows), k), rows])
    all_scores = np.concatenate([scores.ravel(), new_scores])
    all_ids = np.concatenate([ids.ravel(), new_ids])
    order = np.lexsort((all_ids, ~all_scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(n_rows))[:, None] + np.arange(k)
    ]
    scores[:], ids[:] = all_scores[top_indices], all_ids[top_indices]
