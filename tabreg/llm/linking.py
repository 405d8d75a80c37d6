"""Connectivity under a pairwise predicate within groups of any size.

The output is a spanning forest rather than all matching pairs. A group that fits in one block is processed
by one task. A larger group is hash-partitioned into blocks, and its *hub*, the most central member, is
replicated to each. Members connected to the hub within their block need no comparison with each other,
so a large group of near duplicates takes linear time. The remaining *unmatched* members are then compared
with every block of their group, so no connection is missed. A task never holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.arrays import rows_to_batches, iter_rows
from tabreg.llm.hot_keys import HotKeys
from tabreg.llm.workspace import Store

# Takes one member's index and an array of candidate indices; returns a boolean mask of the matching candidates.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]
TestMaker = Callable[[Sequence[bytes]], PairPredicate]

_COMPONENT_SCHEMA = "group long, node long, root long, origin long"


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: TestMaker,
    block_bytes: int,
    store: Store,
) -> DataFrame:
    """Return (``node``, ``root``) edges that span exactly the predicate's connected components in each group.

    ``members`` has ``group``, ``node``, the node's ``centrality`` and the ``n_bytes`` of its payload.
    ``payloads`` has ``node`` and ``payload``; ``make_predicate`` receives the payloads of one tile.
    """
    hub = F.max_by("node", F.struct("centrality", "node")).alias("hub")
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), _block_count(block_bytes).alias("blocks"), hub
    )
    large_groups = store(groups.filter("blocks > 1"))
    hot_keys = HotKeys(large_groups.select("group", "size"))
    nodes = hot_keys.join(
        members, large_groups.drop("size"), ["group"], "node", "left"
    ).fillna(1, ["blocks"])
    block_ids = F.when(
        F.col("node") == F.col("hub"), _block_indices("blocks")
    ).otherwise(F.array(_own("blocks")))
    edges = store(
        _find_tile_components(
            nodes.withColumn("tile", F.explode(block_ids)), payloads, make_predicate
        )
    )
    if not large_groups.count():
        return edges.select("node", "root")

    non_hubs = nodes.filter("node != hub")
    unmatched = store(
        non_hubs.join(
            edges.withColumnRenamed("origin", "hub"),
            ["group", "node", "hub"],
            "left_anti",
        )
    )
    if not unmatched.count():
        return edges.select("node", "root")
    # A group's tiles form a grid, with a row per block of unmatched members and a column per block of non-hub members.
    grid = store(
        unmatched.groupBy("group").agg(_block_count(block_bytes).alias("rows"))
    )
    row_tiles = F.transform(
        _block_indices("blocks"),
        lambda col_idx: _own("rows") * F.col("blocks") + col_idx,
    )
    column_tiles = F.transform(
        _block_indices("rows"),
        lambda row_idx: row_idx * F.col("blocks") + _own("blocks"),
    )
    row_nodes = hot_keys.join(unmatched, grid, ["group"], "node").withColumn(
        "tile", F.explode(row_tiles)
    )
    column_nodes = hot_keys.join(non_hubs, grid, ["group"], "node").withColumn(
        "tile", F.explode(column_tiles)
    )
    return edges.union(
        _find_tile_components(
            row_nodes.unionByName(column_nodes), payloads, make_predicate
        )
    ).select("node", "root")


def _block_count(block_bytes: int) -> Column:
    return F.least(F.count("*"), F.floor(F.sum("n_bytes") / block_bytes) + 1)


def _own(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _block_indices(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _find_tile_components(
    assignments: DataFrame, payloads: DataFrame, make_predicate: TestMaker
) -> DataFrame:
    """Label each linked node in a tile with its component's smallest and first-visited nodes. Hubs are visited first."""

    def search_tiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int, int]]:
        for (group, _), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            tile = {node: payload for _, _, node, payload in rows}
            if len(tile) > 1:
                for component in _find_components(
                    list(tile), make_predicate(list(tile.values()))
                ):
                    root = min(component)
                    yield from ((group, node, root, component[0]) for node in component)

    tile_nodes = assignments.select(
        "group", "tile", "node", (F.col("node") != F.col("hub")).alias("ordinary")
    )
    tiles = tile_nodes.join(payloads, "node").repartition("group", "tile")
    ordered = tiles.sortWithinPartitions("group", "tile", "ordinary", "node").select(
        "group", "tile", "node", "payload"
    )
    return ordered.mapInArrow(
        lambda batches: rows_to_batches(search_tiles(batches), _COMPONENT_SCHEMA),
        _COMPONENT_SCHEMA,
    )


def _find_components(nodes: list[int], predicate: PairPredicate) -> Iterator[list[int]]:
    """Yield non-singleton connected components by breadth-first search, testing only unvisited nodes."""
    unvisited = np.arange(len(nodes))
    while len(unvisited) > 1:
        component, unvisited = [int(unvisited[0])], unvisited[1:]
        n_expanded = 0
        while n_expanded < len(component) and len(unvisited):
            is_match = predicate(component[n_expanded], unvisited)
            component += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
            n_expanded = n_expanded + 1
        if len(component) > 1:
            yield [nodes[idx] for idx in component]
