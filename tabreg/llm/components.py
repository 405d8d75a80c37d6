"""Connected components using alternating large-star and small-star steps.

Both steps preserve connectivity while moving edges towards each component's smallest node (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014). Each needs only a per-node min aggregation and
a join, which is salted for high-degree nodes, so no task has to collect a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.hot_keys import HotKeys
from tabreg.llm.workspace import Store
from tabreg.sources.storage import stored


def connected_components(raw_edges: DataFrame, store: Store = stored) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``raw_edges`` has two integer columns. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored. The edges are materialized with ``store`` on each iteration.
    """
    endpoints = raw_edges.toDF("one", "other")
    edges = endpoints.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    edges = store(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        hot_keys = HotKeys(
            edges.select(F.explode(F.array("high", "low")).alias("node"))
            .groupBy("node")
            .count()
        )
        edges = store(_small_star(_large_star(edges, hot_keys), hot_keys).distinct())
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "smallest")


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = hot_keys.join(
        edges, _min_neighbours(edges, "low"), ["low"], "high", "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = hot_keys.join(edges, _min_neighbours(edges, "high"), ["high"], "low")
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node is a leaf (its only neighbour is smaller) or a root (all are larger)."""
    endpoints = edges.selectExpr("stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)")
    edge_counts = endpoints.groupBy("node").agg(
        (F.sum("down") + F.max("up")).alias("ties")
    )
    return not edge_counts.filter("ties > 1").count()
