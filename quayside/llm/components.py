"""Connected components by local contraction and alternating large-star and small-star steps.

Each task first contracts its partition's edges into stars, one bounded batch at a time. Star steps then merge
components that span batches, in a number of steps that grows with the logarithm of a component's size (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014). Each step is an aggregation and a join, so a node's
neighbours never have to be collected in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from quayside.llm.tables import TempTables
from quayside.operators.lookup import lookup

EDGES_PER_BATCH = 1_000_000


def component_roots(
    edges: DataFrame, temp_tables: TempTables, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is the smallest node in its component.

    Edges must satisfy ``high > low``.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.array([column.to_numpy() for column in batch.columns]))
            if sum(endpoints.shape[1] for endpoints in buffer) >= edges_per_batch:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    coalesced = edges.select("high", "low").coalesce(
        edges.count() // edges_per_batch + 1
    )
    edges = temp_tables.store(
        coalesced.mapInArrow(contract_partition, "high long, low long")
    )
    while not _is_star_forest(edges):
        edges = temp_tables.store(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _contract_to_stars(endpoints: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the smallest node in its component within this batch of edges."""
    nodes, indices = np.unique(endpoints, return_inverse=True)
    indices = indices.reshape(endpoints.shape)
    roots = np.arange(len(nodes))
    while np.any(np.not_equal(*(endpoint_roots := roots[indices]))):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while np.any(roots != (grandparents := roots[roots])):
            roots = grandparents
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots][is_leaf]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    df = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    return (
        df.groupBy("node")
        .agg(expr("bool_or(is_high) and count(*) > 1 as is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    return joined.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()
