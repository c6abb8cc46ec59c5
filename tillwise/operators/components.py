"""Connected components for graphs of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step increases the edge count, and long chains
converge in a number of iterations logarithmic in their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_from_counts,
    lookup,
)
from tillwise.sources.scratch import ScratchTable, compact_for_write, materialize


def link_by_shared_key(df: DataFrame) -> DataFrame:
    """Build edges that connect nodes sharing a key, given (`node`, `key`) rows.

    Each node is linked only to the minimum node for its key, so a key shared by n nodes produces
    n - 1 edges rather than one per pair.
    """
    node_keys = materialize(
        df.filter(F.isnotnull("key")).select("node", "key").distinct()
    )
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    return lookup(
        node_keys, shared_keys, "key", find_hot_keys(node_keys, "key")
    ).select("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node in its component (`root`), given (`node`, `neighbour`) edges.

    Roots are omitted, so any node missing from the result is its own root.
    """
    endpoints = ("node", "neighbour")
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    graph = ScratchTable(
        compact_for_write(
            oriented_edges.filter(F.col("node") != F.col("neighbour")).distinct()
        )
    )
    while True:
        symmetric_edges = graph.rows.union(graph.rows.select("neighbour", "node"))
        node_stats = _find_min_neighbours(symmetric_edges)
        if not node_stats.metrics["n_unsettled"]:
            node_stats.drop()
            return graph.rows.withColumnRenamed("neighbour", "root")
        hot_keys = find_hot_keys_from_counts(
            node_stats.rows.select("node", "degree"),
            node_stats.metrics["n_ends"],
            node_stats.metrics["largest"],
        )
        next_edges = _small_star(
            _large_star(graph.rows, node_stats.rows, hot_keys), hot_keys
        )
        previous_graph = graph
        graph = ScratchTable(compact_for_write(next_edges))
        previous_graph.drop()
        node_stats.drop()


def _find_min_neighbours(symmetric_edges: DataFrame) -> ScratchTable:
    """Find the minimum of each node and its neighbours. The graph has converged when every node is a leaf or a root."""
    node_stats = symmetric_edges.groupBy("node").agg(
        F.least(F.min("neighbour"), F.col("node")).alias("lowest"),
        F.count("*").alias("degree"),
    )
    n_unconverged = F.count_if(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    )
    return ScratchTable(
        compact_for_write(node_stats),
        n_unsettled=n_unconverged,
        n_ends=F.sum("degree"),
        largest=F.max("degree"),
    )


def _large_star(
    oriented_edges: DataFrame, node_stats: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = node_stats.select(F.col("node").alias("neighbour"), "lowest")
    return (
        lookup(oriented_edges, min_neighbours, "neighbour", hot_keys)
        .select("node", F.col("lowest").alias("neighbour"))
        .distinct()
    )


def _small_star(oriented_edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = oriented_edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest")
    )
    source_node = F.when(
        F.col("neighbour") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return (
        lookup(oriented_edges, min_neighbours, "node", hot_keys)
        .select(source_node, "lowest")
        .toDF("node", "neighbour")
        .distinct()
    )
