"""Near-duplicate detection for embeddings using an exact epsilon grid order join.

Distinct vectors are sorted by cell in a grid of width epsilon over the leading principal axes,
then split into blocks. Starting from the full range, intervals of blocks are recursively paired
and subdivided, and pairs that are provably too far apart are pruned along with their
subintervals. Each remaining block pair is a unit of work for a task, where `grid_join`
continues the recursion.

Pruning depends on the data. For vectors spread uniformly across all dimensions, little can be
pruned and the cost is quadratic, although the load stays balanced and memory stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.grid_join import TOLERANCE, Block, IntervalJoin, cosine_to_epsilon
from tillwise.llm.tasks import repartition_and_sort, iter_key_runs
from tillwise.llm.vectors import as_matrix, is_finite, pack_arrays, unpack_arrays
from tillwise.operators.batches import Batches, map_batches, sum_vectors
from tillwise.operators.components import connected_components
from tillwise.operators.joins import find_hot_keys, lookup
from tillwise.operators.ordered import scan_in_order, sum_before
from tillwise.sources.scratch import ScratchTable, compact_for_write, materialize

# Number of subintervals per interval at each level of the recursion over blocks.
FAN_OUT = 16
# A block is replicated for every pair it belongs to, so larger blocks mean a smaller shuffle.
MAX_BLOCK_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class _Grid:
    axes: np.ndarray
    min_cosine: float

    def block(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> Block:
        unit_vectors = _normalize_rows(vectors)
        return Block(ids, copies, unit_vectors, unit_vectors @ self.axes)

    def locate(self, batches: Batches) -> Iterator[Sequence]:
        cell_width = cosine_to_epsilon(self.min_cosine) + TOLERANCE
        for batch in batches:
            coordinates = (
                _normalize_rows(as_matrix(batch["embedding"], len(self.axes)))
                @ self.axes
            )
            yield *batch.columns, list(
                np.floor(coordinates / cell_width).astype(np.int32)
            )

    def pack(self, batches: Batches) -> Iterator[Sequence]:
        for (block_id,), runs in groupby(
            iter_key_runs(batches, "block"), itemgetter(0)
        ):
            rows = pa.concat_batches([run for _, run in runs])
            arrays = (
                rows["node"].to_numpy(),
                rows["copies"].to_numpy(),
                as_matrix(rows["embedding"], len(self.axes)),
            )
            coordinates = self.block(*arrays).coordinates
            yield [block_id], [coordinates.min(axis=0)], [coordinates.max(axis=0)], [
                pack_arrays(*arrays)
            ]

    def join(self, batches: Batches) -> Iterator[Sequence]:
        for _, runs in groupby(iter_key_runs(batches, "one", "other"), itemgetter(0)):
            blocks = [
                self.block(*unpack_arrays(packed.as_py()))
                for _, run in runs
                for packed in run["content"]
            ]
            joined = IntervalJoin(blocks, self.min_cosine)
            has_links = joined.n_links > 0
            yield joined.ids[has_links], joined.lowest_linked_ids()[
                has_links
            ], joined.n_links[has_links]


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    n_axes: int = 16,
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Two rows are linked if their cosine similarity, in double precision, is at least `min_cosine`.
    `n_links` is a row's degree, `component_id` is the smallest id in its connected component, and
    `kept` flags the row with that id. `n_axes` and `block_rows` affect only performance.

    A row has no links if its id is null, or its vector is null, empty, zero or has a null or
    non-finite element. Shorter vectors are zero-padded. Rows with the same id count as separate links
    but belong to one component. Other columns are ignored. Empty input produces an empty result.
    """
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite("embedding")
        & F.exists("embedding", lambda value: value != 0)
    )
    content_hash = F.md5(F.col("embedding").cast("string")).alias("content")
    valid_rows = materialize(
        embeddings.filter(is_valid).select("vec_id", "embedding", content_hash)
    )
    distinct = ScratchTable(
        valid_rows.groupBy("content").agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        ),
        n=F.count("*"),
        width=F.max(F.size("embedding")),
    )
    n_vectors = distinct.metrics["n"]
    n_dims = distinct.metrics["width"] or 1
    block_rows = block_rows or max(
        min(32 * math.isqrt(n_vectors), MAX_BLOCK_ELEMENTS // n_dims), 1
    )

    grid = _Grid(_compute_principal_axes(distinct.rows, n_dims, n_axes), min_cosine)
    blocks = _build_sorted_blocks(distinct.rows, grid, block_rows)
    pairs = find_candidate_block_pairs(
        blocks.drop("content"),
        -(-n_vectors // block_rows),
        cosine_to_epsilon(min_cosine),
    )
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("one", "other")))
    )
    join_input = repartition_and_sort(
        pair_blocks.join(blocks.select("block", "content"), "block"),
        ["one", "other"],
        "block",
    )
    edges = materialize(
        map_batches(join_input, grid.join, "node long, neighbour long, n_links long")
    )

    row_hashes = valid_rows.select("vec_id", "content")
    row_nodes = lookup(
        row_hashes,
        distinct.rows.drop("embedding"),
        "content",
        find_hot_keys(row_hashes, "content"),
    )
    row_nodes = materialize(compact_for_write(row_nodes.drop("content")))
    components = connected_components(
        edges.select("node", "neighbour").union(row_nodes.select("vec_id", "node"))
    )
    node_degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    row_degrees = lookup(
        row_nodes, node_degrees, "node", find_hot_keys(row_nodes, "node"), "left"
    ).select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    clustered = row_degrees.join(
        components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    )
    invalid_rows = embeddings.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    result = clustered.select(
        "vec_id", "n_links", F.coalesce("root", "vec_id").alias("component_id")
    ).union(invalid_rows)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def find_candidate_block_pairs(
    bounding_boxes: DataFrame, n_blocks: int, epsilon: float
) -> DataFrame:
    """Return block pairs (`one` <= `other`) whose bounding boxes (`block`, `low`, `high`) are within `epsilon`."""
    interval_size = FAN_OUT
    while interval_size < n_blocks:
        interval_size *= FAN_OUT
    axis_bounds = bounding_boxes.select(
        "block", "high", F.posexplode("low").alias("axis", "low")
    )
    pairs = bounding_boxes.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("one"), F.col("id").alias("other")
    )
    while interval_size > 1:
        interval_size //= FAN_OUT
        extents = axis_bounds.groupBy(
            F.expr(f"block div {interval_size}").alias("interval"), "axis"
        ).agg(F.min("low").alias("low"), F.max(F.get("high", "axis")).alias("high"))
        box = F.sort_array(F.collect_list(F.struct("axis", "low", "high")))
        intervals = materialize(
            compact_for_write(extents.groupBy("interval").agg(box.alias("box")))
        )
        for side in ("one", "other"):
            subintervals = F.sequence(
                F.col(side) * FAN_OUT, (F.col(side) + 1) * FAN_OUT - 1
            )
            pairs = pairs.withColumn(side, F.explode(subintervals)).join(
                intervals.toDF(side, f"{side}_box"), side
            )
        is_close = _box_distance("one_box", "other_box") <= epsilon + TOLERANCE
        pairs = materialize(
            pairs.filter((F.col("one") <= F.col("other")) & is_close).select(
                "one", "other"
            )
        )
    return pairs


def _box_distance(left_col: str, right_col: str) -> Column:
    gaps = F.zip_with(
        left_col,
        right_col,
        lambda a, b: F.greatest(a.low - b.high, b.low - a.high, F.lit(0.0)),
    )
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap))


def _compute_principal_axes(vectors: DataFrame, n_dims: int, n_axes: int) -> np.ndarray:
    """Return the top `n_axes` principal axes of the normalized vectors as matrix columns."""

    def sum_second_moments(batches: Batches) -> np.ndarray | None:
        total = None
        for batch in batches:
            augmented = np.column_stack(
                [
                    _normalize_rows(as_matrix(batch["embedding"], n_dims)),
                    np.ones(batch.num_rows),
                ]
            )
            total = (augmented.T @ augmented).ravel() + (0 if total is None else total)
        return total

    moments = sum_vectors(
        vectors.select("embedding"), sum_second_moments, (n_dims + 1) ** 2
    ).reshape(n_dims + 1, -1)
    moments /= max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance)[1][:, ::-1][:, :n_axes].copy()


def _build_sorted_blocks(vectors: DataFrame, grid: _Grid, block_rows: int) -> DataFrame:
    """Sort vectors in grid order and return one row per `block`, with its bounding box and serialized `content`.

    Blocks are assigned by row position, so a dense cell spans multiple blocks.
    """
    nodes = vectors.select("node", "copies", "embedding")
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    with_cells = map_batches(
        nodes,
        grid.locate,
        f"node long, copies long, embedding {vector_type}, cell array<int>",
    )
    ordered = scan_in_order(
        with_cells, [], ["cell", "node"], position=sum_before(F.lit(1))
    ).drop("cell")
    partitioned = repartition_and_sort(
        ordered.withColumn("block", F.expr(f"position div {block_rows}")),
        ["block"],
        "position",
    )
    schema = "block long, low array<double>, high array<double>, content binary"
    return materialize(map_batches(partitioned, grid.pack, schema))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and avoids overflow and underflow when squaring extreme values.
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
