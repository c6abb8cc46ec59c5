"""PageRank on a co-membership graph, where members are connected if they share a group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.adjacency import Adjacency, AdjacencyPartition
from tillwise.operators.cooccurrence import count_neighbours, build_small_group_edges
from tillwise.operators.groups import Groups
from tillwise.operators.joins import find_hot_keys, lookup, with_group_size
from tillwise.sources.scratch import ScratchTable, materialize

MAX_STEPS = 200
# Pooling scans the memberships about this many times per iteration, whereas explicit edges are scanned once.
MAX_EDGES_PER_MEMBERSHIP = 4


class SharedGroupNetwork:
    """An undirected graph weighted by the number of groups that two members share.

    Only small groups are expanded into edges. Large groups are *pooled*: each member receives the
    group total minus its own contribution, which gives the same sum at a cost linear in group size.
    If the small groups still produce too many edges per membership, all groups are pooled.
    """

    def __init__(self, groups: Groups):
        self.groups = groups
        edges = build_small_group_edges(groups)
        pooled = groups.large
        n_edges = edges.count()
        pool_all_groups = n_edges > MAX_EDGES_PER_MEMBERSHIP * groups.rows.count()
        if pool_all_groups:
            pooled = with_group_size(groups.rows, "group", "size").filter(
                F.col("size") > 1
            )
        self._pooled = None if pooled is None else materialize(pooled)
        self._neighbour_counts = (
            None if pooled is None else count_neighbours(groups, edges)
        )
        edges = (edges.limit(0) if pool_all_groups else edges).toDF(
            "source", "target", "weight"
        )
        self._edges = Adjacency(
            edges, 0 if pool_all_groups else n_edges, find_hot_keys(edges, "target")
        )

    def members(self) -> DataFrame:
        """Return each non-isolated `member` with its degree (`n_neighbours`) and total edge weight (`strength`)."""
        totals = self._edges.totals().toDF("member", "n_neighbours", "strength")
        if self._pooled is None:
            return totals
        weights = totals.select("member", "strength").union(
            self._pooled.select("member", F.col("size") - 1)
        )
        strengths = weights.groupBy("member").agg(F.sum("strength").alias("strength"))
        return strengths.join(self._neighbour_counts, "member")

    def release(self) -> None:
        """Unpersist the cached edges."""
        self._edges.release()

    def spread(self, amounts: DataFrame) -> DataFrame:
        """Propagate each member's `amount` to its neighbours, returning weighted `inflow` rows to sum per member."""
        schema = f"member {dict(amounts.dtypes)['member']}, inflow double"
        edge_inflows = self._edges.visit(
            amounts.withColumnRenamed("member", "source"), _compute_inflows, schema
        )
        if self._pooled is None:
            return edge_inflows
        contributions = lookup(self._pooled, amounts, "member", self.groups.hot_members)
        group_totals = contributions.groupBy("group").agg(F.sum("amount").alias("pool"))
        with_totals = lookup(
            contributions, group_totals, "group", self.groups.hot_groups
        )
        return edge_inflows.union(
            with_totals.select("member", F.col("pool") - F.col("amount"))
        )


def _compute_inflows(part: AdjacencyPartition) -> pa.Table:
    contributions = part.values["amount"].to_numpy()[part.source_rows] * part.weights
    return pa.table(
        {"member": part.targets, "inflow": np.bincount(part.target_rows, contributions)}
    )


def page_rank(
    groups: Groups, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Return each non-isolated `member` with `n_neighbours` and a PageRank `score` within relative `tolerance`.

    On an undirected graph the PageRank system is symmetric once weighted by strength, so the conjugate
    gradient method solves it in about a quarter of the iterations that power iteration needs.
    Each iteration materializes one table and collects the metrics for the next during that write.
    """
    network = SharedGroupNetwork(groups)
    try:
        return _solve_page_rank(network, damping, tolerance)
    finally:
        network.release()


def _solve_page_rank(
    network: SharedGroupNetwork, damping: float, tolerance: float
) -> DataFrame:
    members = ScratchTable(
        network.members(), n=F.count("*"), mean_strength=F.avg("strength")
    )
    n_members = members.metrics["n"]
    static_cols = members.rows.columns
    if not n_members:
        return members.rows.select("member", "n_neighbours", F.lit(0.0).alias("score"))

    # Ranks are scaled to a mean of 1. Initializing in proportion to strength gives the first residual in closed form.
    initial_rank = F.col("strength") / members.metrics["mean_strength"]
    residual = (1 - damping) * (1 - initial_rank)
    state = members.rows.withColumns(
        {"rank": initial_rank, "residual": residual, "direction": residual}
    )
    previous = members
    for _ in range(MAX_STEPS):
        step = _materialize_step(network, state, damping)
        previous.drop()
        if _error_bound(step.metrics, damping) <= tolerance:
            return step.rows.select(
                "member", "n_neighbours", (F.col("rank") / n_members).alias("score")
            )
        state = _take_conjugate_gradient_step(step, static_cols)
        previous = step
    raise RuntimeError(f"PageRank did not converge in {MAX_STEPS} steps")


def _materialize_step(
    network: SharedGroupNetwork, state: DataFrame, damping: float
) -> ScratchTable:
    """Materialize the state with `effect` (the system matrix times `direction`) and collect the solver metrics."""
    flows = network.spread(
        state.select("member", (F.col("direction") / F.col("strength")).alias("amount"))
    )
    inflows = flows.groupBy("member").agg(F.sum("inflow").alias("inflow"))
    matvec = F.col("direction") - damping * F.col("inflow")

    def inner_product(left: str, right: str) -> Column:
        return F.sum(F.col(left) * F.col(right) / F.col("strength"))

    return ScratchTable(
        inflows.join(state, "member").withColumn("effect", matvec).drop("inflow"),
        residual_norm=inner_product("residual", "residual"),
        curvature=inner_product("direction", "effect"),
        residual_effect=inner_product("residual", "effect"),
        effect_norm=inner_product("effect", "effect"),
        max_residual=F.max(F.abs("residual")),
        max_residual_per_strength=F.max(F.abs("residual") / F.col("strength")),
        min_rank_per_strength=F.min(F.col("rank") / F.col("strength")),
    )


def _take_conjugate_gradient_step(
    step: ScratchTable, static_cols: list[str]
) -> DataFrame:
    """Take the optimal step along the current search direction and compute the next conjugate direction."""
    metrics = step.metrics
    alpha = metrics["residual_norm"] / metrics["curvature"]
    next_norm = (
        metrics["residual_norm"]
        - 2 * alpha * metrics["residual_effect"]
        + alpha**2 * metrics["effect_norm"]
    )
    residual = F.col("residual") - alpha * F.col("effect")
    return step.rows.select(
        *static_cols,
        (F.col("rank") + alpha * F.col("direction")).alias("rank"),
        residual.alias("residual"),
        (
            residual
            + max(next_norm, 0.0) / metrics["residual_norm"] * F.col("direction")
        ).alias("direction"),
    )


def _error_bound(metrics: dict[str, float], damping: float) -> float:
    """Return a guaranteed upper bound on the relative error of every rank.

    If all residuals are within c * (1 - damping), the relative error is at most c. If they are
    within c * strength, the absolute error is at most c / (1 - damping) * strength.
    """
    bound = metrics["max_residual"]
    if metrics["min_rank_per_strength"] > 0:
        bound = min(
            bound,
            metrics["max_residual_per_strength"] / metrics["min_rank_per_strength"],
        )
    return bound / (1 - damping)
