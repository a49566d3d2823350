"""Single-destination shortest routes in a directed graph."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from quayside.operators.union import union_all
from quayside.session import materialise


def shortest_routes_to(edges: DataFrame, destination: str) -> DataFrame:
    """Return ``node, hops, next_node, factor`` for every node that can reach ``destination``.

    ``edges`` has one ``node, next_node, factor`` row per edge. A route's factor is the product of its
    edge factors. Ties between equally short routes are broken by the lowest next node.

    Runs a breadth-first search from the destination, one join per hop, until no new nodes are found.
    """
    edges = materialise(edges.where(col("node") != destination))
    direct_routes = edges.where(col("next_node") == destination).selectExpr(
        "node", "1 as hops", "next_node", "factor"
    )
    frontier = direct_routes
    recent_routes = direct_routes
    settled_batches = []
    for hops in count(1):
        # Most nodes are near the destination. After hops 1, 4, 16 and so on, move settled routes out of
        # the working set and prune their nodes' edges, so that searching a long tail stays cheap.
        if hops == 4 ** len(settled_batches):
            settled_batches.append(recent_routes)
            edges = materialise(edges.join(recent_routes, "node", "left_anti"))
            recent_routes = recent_routes.limit(0)
        is_new = col("hops") > hops
        observation = Observation()
        best_routes = _best_route_per_node(
            recent_routes.unionByName(_extend_routes(edges, frontier))
        )
        recent_routes = materialise(
            best_routes.observe(observation, count_if(is_new).alias("new_nodes"))
        )
        frontier = recent_routes.where(is_new)
        if observation.get["new_nodes"] == 0:
            return union_all([*settled_batches, recent_routes])


def _extend_routes(edges: DataFrame, routes: DataFrame) -> DataFrame:
    onward_routes = routes.selectExpr(
        "node as next_node", "hops", "factor as onward_factor"
    )
    return edges.join(onward_routes, "next_node").selectExpr(
        "node", "hops + 1 as hops", "next_node", "factor * onward_factor as factor"
    )


def _best_route_per_node(routes: DataFrame) -> DataFrame:
    best_route = F.min(struct("hops", "next_node", "factor")).alias("best")
    return routes.groupBy("node").agg(best_route).select("node", "best.*")
