"""Exact top-k search by inner product, as a Voronoi nearest-neighbour join.

Query and data vectors are assigned to the cells of a few pivots. Small per-cell summaries bound
the search radius of each group of query cells, and a data vector is replicated only to the groups
that may need it. Each group's data is split into shards, each shard is searched exactly, and the
per-shard results are merged. This spreads both the queries and the data of a skewed cell.

Pruning helps to the extent that the data is clustered. At worst, all data goes to every group.
Vectors whose norm is too large for 64-bit arithmetic bypass the cells and are scored by brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import concat_ranges, mix64
from tillwise.llm.tasks import repartition_and_sort, iter_key_runs
from tillwise.llm.vectors import is_finite
from tillwise.llm.voronoi import (
    LocalTopKSearch,
    SphereTransform,
    find_nearest_pivots,
    compute_pruning_radii,
    select_pivots,
    nearest_neighbour_tour,
)
from tillwise.operators.batches import Batches, map_batches
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import ScratchTable, materialize

# Limits the size of the pivot sample, the cell summaries and the broadcast table of radii.
MAX_PIVOTS = 2048
SAMPLE_PER_PIVOT = 4
# Limits the memory used by a group's queries. Larger groups mean less data replication.
MAX_GROUP_ELEMENTS = 1 << 22
# Inner products are guaranteed to fit in 64 bits up to this squared norm.
MAX_SQUARED_LENGTH = 9e18
MIN_LONG, MAX_LONG = -(1 << 63), (1 << 63) - 1
# `quantise` clamps to the 64-bit range, so a component at either limit has unknown magnitude.
SENTINEL_TO_INFINITY = {MIN_LONG: -math.inf, MAX_LONG: math.inf}
QUERY_CELL = -1
CANDIDATE_SCHEMA = "query long, query_id long, vec_id long, score long"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantise(embedding: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite component.

    Components that overflow are clamped to the 64-bit range.
    """

    def quantise_component(value: Column) -> Column:
        return F.floor(value.cast("double") * scale)

    return F.when(is_finite(embedding), F.transform(embedding, quantise_component))


@dataclass(frozen=True)
class RoutingTable:
    """Routes rows to jobs. Neighbouring query cells form a region, whose queries are hashed into groups of bounded size.

    A data vector goes to all groups of region r if it lies at least `min_radii[r, cell]` from its pivot.
    """

    region_of_cell: np.ndarray
    n_groups: np.ndarray
    min_radii: np.ndarray
    n_shards: int

    def send(self, batches: Batches) -> Iterator[Sequence]:
        """Replicate rows, tagging each copy with its `job` (a group and shard) and `cell` (-1 for a query)."""
        first_groups = np.cumsum(self.n_groups) - self.n_groups
        for batch in batches:
            row_hashes = (
                mix64(batch["serial"].to_numpy().view(np.uint64)) >> np.uint64(1)
            ).view(np.int64)
            cells = batch["cell"].to_numpy()
            radii = batch["radius"].to_numpy()
            payload = batch.select(["serial", "vec_id", "radius", "vector"])
            for first_group, n_groups, min_radii in zip(
                first_groups, self.n_groups, self.min_radii
            ):
                data_indices = np.flatnonzero(radii >= min_radii[cells])
                columns = payload.take(data_indices).columns
                for group in range(first_group, first_group + n_groups):
                    yield group * self.n_shards + row_hashes[
                        data_indices
                    ] % self.n_shards, cells[data_indices], *columns

            query_cells = batch["query_cell"].to_numpy()
            query_indices = np.flatnonzero(query_cells >= 0)
            for chunk in np.array_split(
                query_indices, len(query_indices) * self.n_shards // batch.num_rows + 1
            ):
                regions = self.region_of_cell[query_cells[chunk]]
                groups = (
                    first_groups[regions] + row_hashes[chunk] % self.n_groups[regions]
                )
                jobs = concat_ranges(
                    groups * self.n_shards, np.full(len(chunk), self.n_shards)
                )
                yield jobs, np.full(len(jobs), QUERY_CELL), *payload.take(
                    np.repeat(chunk, self.n_shards)
                ).columns


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, group_size: int | None = None
) -> DataFrame:
    """For each (`vec_id`, `vector`) row matching `is_query`, return the k other rows with the highest inner product.

    Vectors hold integers; see `quantise`. The result has `query_id`, a 1-based `rank`, `vec_id` and
    `score`. Ties go to the smaller id, and a query with fewer than k candidates returns them all.
    Up to `MAX_PIVOTS` pivots are sampled; the pivots and `group_size` affect only performance.

    Rows with a null id, vector or component are excluded. Shorter vectors are zero-padded.
    Duplicate rows count separately as queries and as candidates. Other columns are ignored. The
    result is empty if there are no queries. Reading the result fails if one of its scores overflows
    64 bits or depends on a component that overflowed.
    """
    spark = vectors.sparkSession
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    with_norms = vectors.select(
        "vec_id",
        F.col("vector").cast("array<long>"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        squared_norm.alias("squared"),
        F.monotonically_increasing_id().alias("serial"),
    )
    has_large_norm = F.col("squared") > MAX_SQUARED_LENGTH
    staged = ScratchTable(
        with_norms.filter(F.isnotnull("vec_id") & F.isnotnull("squared")),
        n_long=F.count_if(has_large_norm),
        n_rows=F.count_if(~has_large_norm),
        n_queries=F.count_if(F.col("is_query") & ~has_large_norm),
        width=F.max(F.when(~has_large_norm, F.size("vector"))),
        radius=F.sqrt(F.max(F.when(~has_large_norm, F.col("squared")))),
    )
    regular_rows = staged.rows.filter(~has_large_norm)
    candidates = []
    if staged.metrics["n_queries"]:
        candidates.append(
            _join_by_cells(regular_rows, staged.metrics, k, group_size).withColumn(
                "overflow", F.lit(0)
            )
        )
    if staged.metrics["n_long"]:
        candidates.append(
            materialize(
                _select_top_k(
                    _score_large_norm_pairs(
                        staged.rows.filter(has_large_norm), regular_rows
                    ),
                    k,
                ).drop("rank")
            )
        )
    staged.drop()
    if not candidates:
        return spark.createDataFrame([], RESULT_SCHEMA)

    error_message = F.format_string(
        "the score of query %d and vector %d exceeds 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    top_k = _select_top_k(reduce(DataFrame.unionByName, candidates), k)
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(
            F.desc("overflow"), F.desc("score"), "vec_id"
        )
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _score_large_norm_pairs(
    large_norm_rows: DataFrame, regular_rows: DataFrame
) -> DataFrame:
    """Score every pair with a large-norm vector in arbitrary precision. `overflow` is 1 above the 64-bit range, -1 below."""

    def build_pairs(queries: DataFrame, data: DataFrame) -> DataFrame:
        query_rows = (
            queries.filter("is_query")
            .select("serial", "vec_id", "vector")
            .toDF("query", "query_id", "asked")
        )
        return query_rows.crossJoin(data.select("serial", "vec_id", "vector")).filter(
            F.col("query") != F.col("serial")
        )

    def compute_inner_product(
        left: pa.ListScalar, right: pa.ListScalar
    ) -> tuple[int, int]:
        total = sum(
            SENTINEL_TO_INFINITY.get(x, x) * SENTINEL_TO_INFINITY.get(y, y)
            for x, y in zip(left.as_py(), right.as_py())
            if x and y
        )
        return (
            (total, 0) if MIN_LONG <= total <= MAX_LONG else (0, -1 if total < 0 else 1)
        )

    def score_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            scores, overflows = zip(
                *map(compute_inner_product, batch["asked"], batch["vector"])
            )
            yield batch["query"], batch["query_id"], batch["vec_id"], scores, overflows

    pairs = build_pairs(large_norm_rows, regular_rows.union(large_norm_rows)).union(
        build_pairs(regular_rows, large_norm_rows)
    )
    return map_batches(pairs, score_batches, f"{CANDIDATE_SCHEMA}, overflow int")


def _join_by_cells(
    rows: DataFrame, metrics: Mapping, k: int, group_size: int | None
) -> DataFrame:
    """Return candidates that include the top k for every query. The result's lineage does not depend on `rows`."""
    spark = rows.sparkSession
    n_rows = metrics["n_rows"]
    n_dims = metrics["width"] or 1
    sphere = SphereTransform(n_dims, max(metrics["radius"], 1))
    pivots = _sample_pivots(rows, n_rows, sphere)
    located = materialize(_assign_cells(rows, sphere, pivots))

    group_size = group_size or max(
        min(4 * math.isqrt(n_rows), MAX_GROUP_ELEMENTS // n_dims), 1
    )
    routes = spark.sparkContext.broadcast(
        plan_routes(located, pivots, n_rows, k, group_size)
    )
    schema = "job long, cell int, serial long, vec_id long, radius double, vector array<long>"
    routed = map_batches(located, lambda batches: routes.value.send(batches), schema)
    return _search_top_k(
        repartition_and_sort(routed, ["job"], "cell"), sphere, pivots, k
    )


def plan_routes(
    located: DataFrame, pivots: np.ndarray, n_rows: int, k: int, group_size: int
) -> RoutingTable:
    """Group the query cells and compute their pruning radii from summaries of at most k + 2 rows per pivot."""
    query_stats = (
        located.filter(F.col("query_cell") >= 0)
        .groupBy("query_cell")
        .agg(F.count("*"), F.max("query_radius"))
    )
    cells, counts, radii = map(np.array, zip(*sorted(query_stats.collect())))
    radius_rank = F.row_number().over(Window.partitionBy("cell").orderBy("radius"))
    nearest = (
        located.select("cell", "radius", radius_rank.alias("place"))
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )
    pruning_radii = compute_pruning_radii(
        pivots,
        cells,
        radii,
        nearest["cell"].to_numpy(),
        nearest["radius"].to_numpy(),
        k,
    )

    region_of_cell = np.zeros(len(pivots), np.int64)
    region_sizes = []
    min_radii = []
    for i in nearest_neighbour_tour(pivots[cells]):
        if not region_sizes or region_sizes[-1] + counts[i] > group_size:
            region_sizes.append(0)
            min_radii.append(pruning_radii[i])
        region_sizes[-1] += counts[i]
        min_radii[-1] = np.minimum(min_radii[-1], pruning_radii[i])
        region_of_cell[cells[i]] = len(region_sizes) - 1

    n_groups = -(-np.array(region_sizes) // group_size)
    # Aim for a few jobs per partition, but cap the shards so replicated queries do not outnumber data rows.
    target_shards = math.ceil(
        4 * get_shuffle_partitions(located.sparkSession) / n_groups.sum()
    )
    n_shards = max(min(target_shards, n_rows // min(group_size, counts.sum())), 1)
    return RoutingTable(
        region_of_cell, n_groups, np.array(min_radii, np.float32), int(n_shards)
    )


def _sample_pivots(rows: DataFrame, n_rows: int, sphere: SphereTransform) -> np.ndarray:
    n_pivots = min(math.isqrt(n_rows), MAX_PIVOTS)
    row_hash = F.xxhash64("serial")
    sample_size = SAMPLE_PER_PIVOT * n_pivots
    # Downsample first; otherwise every partition would send a full-size sample to a single task.
    downsampled = rows.filter(
        F.pmod(row_hash, F.lit(max(n_rows // (2 * sample_size), 1))) == 0
    )
    sample = downsampled.orderBy(row_hash).limit(sample_size).select("vector").toArrow()
    return select_pivots(
        sphere.data_points(sample["vector"].combine_chunks()), n_pivots
    )


def _assign_cells(
    rows: DataFrame, sphere: SphereTransform, pivots: np.ndarray
) -> DataFrame:
    """Assign each row a cell and pivot distance, both as data and as a query. Non-query rows get `query_cell` -1."""

    def assign_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            query_indices = np.flatnonzero(
                batch["is_query"].to_numpy(zero_copy_only=False)
            )
            query_cells = np.full(batch.num_rows, -1)
            query_radii = np.zeros(batch.num_rows)
            points = sphere.query_points(batch["vector"].take(query_indices))
            query_cells[query_indices], query_radii[query_indices] = (
                find_nearest_pivots(points, pivots)
            )
            data_assignments = find_nearest_pivots(
                sphere.data_points(batch["vector"]), pivots
            )
            yield batch["serial"], batch["vec_id"], batch[
                "vector"
            ], *data_assignments, query_cells, query_radii

    cell_fields = "cell int, radius double, query_cell int, query_radius double"
    schema = f"serial long, vec_id long, vector array<long>, {cell_fields}"
    return map_batches(rows.drop("squared"), assign_batches, schema)


def _search_top_k(
    jobs: DataFrame, sphere: SphereTransform, pivots: np.ndarray, k: int
) -> DataFrame:
    """Return the top k per query and job. A job's queries sort first, so only they are held in memory."""

    def search_batches(batches: Batches) -> Iterator[Sequence]:
        for _, job_runs in groupby(
            iter_key_runs(batches, "job", "cell"), lambda run: run[0][0]
        ):
            queries, local_search = [], None
            for (_, cell), rows in job_runs:
                if cell == QUERY_CELL:
                    queries.append(rows)
                elif queries:
                    local_search = local_search or LocalTopKSearch(
                        pa.concat_batches(queries), sphere, k
                    )
                    local_search.visit(rows, pivots[cell])
            if local_search:
                yield local_search.results()

    return map_batches(jobs, search_batches, CANDIDATE_SCHEMA)
