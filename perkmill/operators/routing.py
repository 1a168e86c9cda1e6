"""Batched shortest-path search across multiple networks and origins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.operators.joins import join_lookup
from perkmill.sources.scratch import materialize

_SEARCH_KEYS = ["network", "origin"]
_NODE_KEYS = [*_SEARCH_KEYS, "node"]


def find_shortest_paths(trips: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest-path `length` of each distinct trip whose destination is reachable.

    Path length is unbounded, and trips with the same origin share one search. Each iteration only
    relaxes edges from nodes whose distance improved in the previous iteration. Once all of an
    origin's destinations are reached, paths that cannot improve on any of them are pruned.

    Args:
        trips: `network`, `origin` (the start node) and `node` (the destination).
        edges: Directed edges with `network`, `node`, `neighbour` and an integer `length`.
            Edges with a negative or null length are ignored.
    """
    length = F.col("length")
    is_improved = F.col("is_new")
    grouped_edges = edges.filter(length >= 0).groupBy("network", "node", "neighbour")
    shortest_edges = materialize(grouped_edges.agg(F.min(length).alias("step")))
    distances = trips.select(
        *_NODE_KEYS, F.lit(True).alias("is_goal"), F.lit(None).alias("length")
    )
    candidates = trips.selectExpr(*_SEARCH_KEYS, "origin AS node", "0L AS offer")
    min_length = F.least(F.min(length), F.min("offer"))
    while True:
        distances = materialize(
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*_NODE_KEYS)
            .agg(
                F.max("is_goal").alias("is_goal"),
                min_length.alias("length"),
                (~min_length.eqNullSafe(F.min(length))).alias("is_new"),
            )
        )
        destinations = distances.filter("is_goal")
        if distances.filter(is_improved).isEmpty():
            return destinations.filter(length.isNotNull()).select(*_NODE_KEYS, length)
        upper_bound = F.when(F.count(length) == F.count("*"), F.max(length)).alias(
            "horizon"
        )
        candidates = (
            join_lookup(
                distances.filter(is_improved),
                destinations.groupBy(_SEARCH_KEYS).agg(upper_bound),
                _SEARCH_KEYS,
            )
            .filter(F.col("horizon").isNull() | (length < F.col("horizon")))
            .join(shortest_edges, ["network", "node"])
            .selectExpr(*_SEARCH_KEYS, "neighbour AS node", "length + step AS offer")
        )
