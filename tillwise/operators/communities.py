"""Community detection in bipartite graphs, such as customers and the products they bought.

Each right node starts in its own community. The two sides then alternate, assigning each node to
the community that maximizes bipartite modularity (Barber, "Modularity and community detection
in bipartite networks", 2007). Communities are also merged when that increases modularity. This
repeats until modularity converges.

Each update scans the cached edges once and shuffles labels rather than edges. Pairs of nodes on
the same side are never generated. Only edge weight above the null-model expectation counts, so a
hub such as a best seller does not collapse the graph into one community.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import total
from tillwise.operators.adjacency import Adjacency, AdjacencyPartition
from tillwise.operators.groups import symmetrize_pairs
from tillwise.operators.joins import (
    find_all_hot_keys,
    find_hot_keys,
    lookup,
    reduce_by_key,
)
from tillwise.session import run_concurrently
from tillwise.sources.scratch import ScratchTable, materialize

OTHER_SIDE = {"left": "right", "right": "left"}
# A right node's label is more reliable the higher its degree. Its edges are weighted by its degree
# raised to this power, so that noise from the long tail does not outweigh the strong signals.
EVIDENCE_POWER = 0.25
# Convergence threshold: stop when updating both sides improves modularity by less than this.
MIN_GAIN = 1e-6


class Communities(NamedTuple):
    """The (node, `community`) assignments for each side and their modularity."""

    left: DataFrame
    right: DataFrame
    modularity: float


def find_communities(edges: DataFrame) -> Communities:
    """Return the highest-modularity labelling found. `edges` must be distinct, materialized (`left`, `right`) rows."""
    graph = _BipartiteGraph(edges)
    right = graph.right_nodes.withColumn("community", F.col("right"))
    best = None
    try:
        while True:
            left, modularity, _ = graph.adopt("left", right)
            current = Communities(
                left.select("left", "community"),
                right.select("right", "community"),
                modularity,
            )
            if best and modularity - best.modularity < MIN_GAIN:
                return current if modularity >= best.modularity else best
            right, _, cross_edges = graph.adopt("right", left)
            right, best = graph.merge(left, right, cross_edges), current
    finally:
        graph.release()


class _BipartiteGraph:
    """A weighted bipartite graph. Each side's labels are (node, `strength`, `community`) rows."""

    def __init__(self, edges: DataFrame):
        self._hot = {side: find_hot_keys(edges, side) for side in OTHER_SIDE}
        self._types = dict(edges.dtypes)
        # Use integer weights so that sums, and therefore ties, do not depend on row order.
        weight = F.round(16 * F.pow(F.count("*"), EVIDENCE_POWER)).cast("long")
        nodes = edges.groupBy("right").agg(
            weight.alias("weight"), (weight * F.count("*")).alias("strength")
        )
        node_table = ScratchTable(nodes, weight=total("strength"))
        self.right_nodes = node_table.rows.drop("weight")
        self._total = max(node_table.metrics["weight"], 1)
        weighted = lookup(
            edges.filter(F.isnotnull("left")),
            node_table.rows.drop("strength"),
            "right",
            self._hot["right"],
        )
        weighted = ScratchTable(weighted, n=F.count("*"))

        def build_adjacency(side: str) -> Adjacency:
            directed = weighted.rows.select(OTHER_SIDE[side], side, "weight").toDF(
                "source", "target", "weight"
            )
            return Adjacency(directed, weighted.metrics["n"], self._hot[side])

        self._edges = dict(
            zip(
                OTHER_SIDE,
                run_concurrently(edges.sparkSession, build_adjacency, OTHER_SIDE),
            )
        )

    def release(self) -> None:
        for adjacency in self._edges.values():
            adjacency.release()

    def adopt(
        self, side: str, neighbours: DataFrame
    ) -> tuple[DataFrame, float, DataFrame | None]:
        """Assign each node of `side` to the community that maximizes modularity. Return the labels and modularity.

        For the right side, also return rows that sum to the edge `weight` between communities `a` and `b`.
        """
        shares = neighbours.groupBy("community").agg(
            (F.sum("strength") / self._total).alias("share")
        )
        labelled = lookup(
            neighbours, shares, "community", find_hot_keys(neighbours, "community")
        )
        values = labelled.select(
            F.col(OTHER_SIDE[side]).alias("source"), "community", "share"
        )
        assign_labels = partial(
            _choose_communities,
            spread=list(self._hot[side].lanes),
            with_crossing=side == "right",
        )
        node_type = self._types[side]
        label_type = self._types["right"]
        schema = f"node {node_type}, community {label_type}, share double, weight long, strength long, chosen {label_type}"
        shortfall = (F.col("strength") * F.col("share") - F.col("weight")).alias(
            "shortfall"
        )
        results = ScratchTable(
            self._edges[side].visit(values, assign_labels, schema),
            shortfall=total(shortfall),
        )
        labels = results.rows.filter(F.isnotnull("strength")).select(
            "node", "strength", "community"
        )
        cross_edges = results.rows.filter(F.isnotnull("chosen")).select(
            "community", "chosen", "weight"
        )
        total_shortfall = results.metrics["shortfall"]

        if self._hot[side]:
            candidates = results.rows.filter(F.isnotnull("node") & F.isnull("strength"))
            # Safe to broadcast: there are no more hot nodes than partitions.
            strengths = F.broadcast(
                candidates.groupBy("node").agg(F.sum("weight").alias("strength"))
            )
            candidates = candidates.groupBy("node", "community", "share").agg(
                F.sum("weight").alias("weight")
            )
            best_candidate = F.min(
                F.struct(shortfall, F.col("community").alias("chosen"))
            ).alias("best")
            best_per_node = (
                candidates.join(strengths, "node")
                .groupBy("node", "strength")
                .agg(best_candidate)
            )
            hot_labels = ScratchTable(
                best_per_node.select("node", "strength", "best.*"),
                shortfall=total("shortfall"),
            )
            labels = labels.union(hot_labels.rows.select("node", "strength", "chosen"))
            cross_edges = cross_edges.union(
                candidates.join(F.broadcast(hot_labels.rows), "node").select(
                    *cross_edges.columns
                )
            )
            total_shortfall += hot_labels.metrics["shortfall"]
        cross_edges = cross_edges.toDF("a", "b", "weight") if side == "right" else None
        return (
            labels.withColumnRenamed("node", side),
            -total_shortfall / self._total,
            cross_edges,
        )

    def merge(
        self, left: DataFrame, right: DataFrame, cross_edges: DataFrame
    ) -> DataFrame:
        """Relabel `right`, merging each community into its best partner if that is larger and not itself merging."""
        proposals = (
            self._best_partners(left, right, cross_edges)
            .filter("is_larger")
            .select("community", "partner")
        )
        proposals = ScratchTable(proposals, n=F.count("*"))
        if not proposals.metrics["n"]:
            return right
        merge_sources = proposals.rows.select(F.col("community").alias("partner"))
        merges = lookup(
            proposals.rows,
            merge_sources,
            "partner",
            find_hot_keys(proposals.rows, "partner"),
            "left_anti",
        )
        joined = lookup(
            right, merges, "community", find_hot_keys(right, "community"), "left"
        )
        return materialize(
            joined.select(
                "right",
                "strength",
                F.coalesce("partner", "community").alias("community"),
            )
        )

    def _best_partners(
        self, left: DataFrame, right: DataFrame, cross_edges: DataFrame
    ) -> DataFrame:
        """Return each community's merge `partner` with the largest positive modularity gain, if it has one."""
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        cross_edges = cross_edges.filter(F.col("a") != F.col("b")).select(
            *endpoints, "weight"
        )
        weight = F.sum("weight")
        pairs = reduce_by_key(
            cross_edges,
            ["a", "b"],
            lambda df: df.groupBy("a", "b").agg(weight.alias("weight")),
        )
        pairs = materialize(pairs)

        strengths = left.select("community", "strength", F.lit(0)).union(
            right.select("community", F.lit(0), "strength")
        )
        volumes = (
            strengths.toDF("community", "left", "right")
            .groupBy("community")
            .sum("left", "right")
        )
        for end, hot_keys in find_all_hot_keys(
            pairs, {end: F.col(end) for end in "ab"}
        ).items():
            pairs = lookup(
                pairs, volumes.toDF(end, f"{end}_left", f"{end}_right"), end, hot_keys
            )

        a_left, a_right, b_left, b_right = (
            F.col(f"{end}_{side}").cast("double") for end in "ab" for side in OTHER_SIDE
        )
        gain = F.col("weight") - (a_left * b_right + b_left * a_right) / self._total
        larger = F.when(a_left + a_right > b_left + b_right, F.col("a")).otherwise(
            F.col("b")
        )
        gains = pairs.filter(gain > 0).select(
            "a", "b", gain.alias("gain"), larger.alias("larger")
        )
        best = F.max(
            F.struct(
                "gain",
                "partner",
                (F.col("partner") == F.col("larger")).alias("is_larger"),
            )
        )
        best_partners = (
            symmetrize_pairs(gains, "community", "partner")
            .groupBy("community")
            .agg(best.alias("best"))
        )
        return best_partners.select("community", "best.*")


def _choose_communities(
    part: AdjacencyPartition, spread: list, with_crossing: bool
) -> pa.Table:
    """Aggregate a partition's edge weights by (node, community) and return up to three kinds of rows.

    Nodes whose edges are all in this partition get their best community and `strength`. Nodes in `spread`
    are salted across partitions and get one row per candidate community. If `with_crossing` is set, the
    weights of rejected candidates are summed by (`community`, `chosen`) in rows with a null node.
    """
    labels = pc.unique(part.values["community"]).sort()
    codes = pc.index_in(part.values["community"], labels).to_numpy()
    shares = np.empty(len(labels))
    shares[codes] = part.values["share"].to_numpy()
    nodes, communities, weights = _sum_weights_by_pair(
        part.target_rows, codes[part.source_rows], part.weights
    )

    offsets = np.flatnonzero(np.diff(nodes, prepend=-1))
    strengths = np.add.reduceat(weights, offsets)
    shortfalls = strengths[nodes] * shares[communities] - weights
    min_indices = np.flatnonzero(
        shortfalls == np.minimum.reduceat(shortfalls, offsets)[nodes]
    )
    best_indices = min_indices[np.diff(nodes[min_indices], prepend=-1) > 0]
    is_salted = pc.is_in(part.targets, pa.array(spread, part.targets.type)).to_numpy(
        zero_copy_only=False
    )

    output_indices = np.concatenate(
        [best_indices[~is_salted], np.flatnonzero(is_salted[nodes])]
    )
    candidates = pa.table(
        {
            "node": part.targets.take(nodes[output_indices]),
            "community": labels.take(communities[output_indices]),
            "share": shares[communities[output_indices]],
            "weight": weights[output_indices],
            "strength": pa.array(
                strengths[nodes[output_indices]], mask=is_salted[nodes[output_indices]]
            ),
            "chosen": pa.nulls(len(output_indices), labels.type),
        }
    )
    if not with_crossing:
        return candidates
    chosen = communities[best_indices][nodes]
    is_rejected = (communities != chosen) & ~is_salted[nodes]
    rejected_codes, chosen_codes, sums = _sum_weights_by_pair(
        communities[is_rejected], chosen[is_rejected], weights[is_rejected]
    )
    cross_edges = pa.table(
        {
            "community": labels.take(rejected_codes),
            "weight": sums,
            "chosen": labels.take(chosen_codes),
        }
    )
    return pa.concat_tables([candidates, cross_edges], promote_options="default")


def _sum_weights_by_pair(
    first: np.ndarray, second: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct pairs of 32-bit indices in ascending order, with the total weight of each."""
    keys, inverse = np.unique(
        first.astype(np.int64) << 32 | second, return_inverse=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, np.bincount(inverse, weights).astype(np.int64)
