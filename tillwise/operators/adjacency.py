"""Graph edges that are shuffled once and cached on the executors for iterative algorithms.

Joining edges to nodes would shuffle every edge on each iteration. Instead, only node values are
shuffled, once to each edge partition that needs them, in a fixed order so their keys can be omitted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.batches import Batches, map_batches
from tillwise.operators.joins import HotKeys

# The number of edges a task holds in memory, and the minimum that justifies a separate task.
EDGES_PER_PART = 3_000_000
MIN_EDGES_PER_PART = 200_000
BUNDLE_BATCH_SIZE = 1_000_000


class AdjacencyPartition(NamedTuple):
    """Edge i connects row `source_rows[i]` of `values` to `targets[target_rows[i]]` with weight `weights[i]`."""

    values: pa.Table
    targets: pa.Array
    source_rows: np.ndarray
    target_rows: np.ndarray
    weights: np.ndarray


class Adjacency:
    """A cached edge list of about `n_edges` (`source`, `target`, `weight`) rows, partitioned by target.

    All edges of a target share a partition, except that targets in `hot_keys` are salted across several.
    """

    def __init__(self, edges: DataFrame, n_edges: int, hot_keys: HotKeys):
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        desired_partitions = (
            math.ceil(n_edges / EDGES_PER_PART / parallelism) * parallelism
        )
        self._n_parts = max(min(desired_partitions, n_edges // MIN_EDGES_PER_PART), 1)
        self._block = (
            F.pmod(F.xxhash64("source"), F.lit(self._n_parts))
            .cast("int")
            .alias("block")
        )
        salt = F.pmod(F.hash("source"), hot_keys.lane_count("target"))
        partition_id = F.pmod(F.hash("target", salt), F.lit(self._n_parts)).alias(
            "part"
        )
        assigned_edges = edges.select(
            "source", "target", "weight", self._block, partition_id
        )
        shuffled_bundles = self._deal(
            map_batches(assigned_edges, _bundle_edges, "part int, edges binary"), "part"
        )
        dtypes = dict(edges.dtypes)
        schema = (
            f"part int, routes array<struct<block:int,sources:array<{dtypes['source']}>>>, edges binary,"
            f" targets array<{dtypes['target']}>, degrees array<long>, strengths array<long>"
        )
        self._parts = _cache(
            self._deal(map_batches(shuffled_bundles, _pack_partition, schema), "part")
        )
        self._routes = _cache(
            self._deal(self._parts.select("part", F.inline("routes")), "block")
        )

    def totals(self) -> DataFrame:
        """Return each `target` with its edge count (`degree`) and total edge weight (`strength`)."""
        partial_totals = self._parts.select(
            F.inline(F.arrays_zip("targets", "degrees", "strengths"))
        )
        aggregates = F.sum("degrees").alias("degree"), F.sum("strengths").alias(
            "strength"
        )
        return partial_totals.groupBy(F.col("targets").alias("target")).agg(*aggregates)

    def visit(
        self,
        values: DataFrame,
        func: Callable[[AdjacencyPartition], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each edge partition. `values` must contain one row for every `source`."""

        def process_partition(partition: pa.Table, messages: pa.Table) -> pa.Table:
            source_values = pa.concat_tables(
                map(_decode, messages.sort_by("block")["values"])
            ).combine_chunks()
            edge_arrays = (
                column.to_numpy() for column in _decode(partition["edges"][0]).columns
            )
            return func(
                AdjacencyPartition(
                    source_values, partition["targets"][0].values, *edge_arrays
                )
            )

        nodes = self._deal(values.select("*", self._block), "block").groupBy("block")
        messages = (
            self._routes.groupBy("block")
            .cogroup(nodes)
            .applyInArrow(_route_node_values, "to int, block int, values binary")
        )
        partitions = self._parts.select("part", "targets", "edges").groupBy("part")
        return partitions.cogroup(
            self._deal(messages, "to").groupBy("to")
        ).applyInArrow(process_partition, schema)

    def release(self) -> None:
        """Unpersist the routing table and edge partitions to free executor disk space."""
        self._routes.unpersist()
        self._parts.unpersist()

    def _deal(self, rows: DataFrame, partition_id_col: str) -> DataFrame:
        return rows.repartitionById(self._n_parts, partition_id_col)


def _cache(rows: DataFrame) -> DataFrame:
    # Cache eagerly: Spark only uses a cache's partitioning once it is materialized.
    rows.persist(StorageLevel.DISK_ONLY).count()
    return rows


def _bundle_edges(batches: Batches) -> Iterator[Sequence]:
    """Serialize edges into compressed per-partition bundles, which are much smaller to shuffle than rows."""

    def build_bundles(edges: pa.Table) -> Sequence:
        partition_ids, lengths = np.unique(edges["part"].to_numpy(), return_counts=True)
        return partition_ids, _encode_runs(
            edges.combine_chunks().sort_by("part"), lengths
        )

    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= BUNDLE_BATCH_SIZE:
            yield build_bundles(pa.Table.from_batches(buffer))
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield build_bundles(pa.Table.from_batches(buffer))


def _pack_partition(batches: Batches) -> Iterator[Sequence]:
    tables = [_decode(bundle) for batch in batches for bundle in batch["edges"]]
    if not tables:
        return
    edges = pa.concat_tables(tables)
    sources, targets = (
        edges[endpoint].combine_chunks().dictionary_encode()
        for endpoint in ("source", "target")
    )
    blocks = np.empty(len(sources.dictionary), np.int32)
    blocks[sources.indices.to_numpy()] = edges["block"].to_numpy()
    # Sort deterministically so that a lost partition still matches the routing table when recomputed.
    id_order = pc.sort_indices(sources.dictionary).to_numpy()
    order = id_order[np.argsort(blocks[id_order], kind="stable")]
    block_ids, offsets = np.unique(blocks[order], return_index=True)
    block_sources = pa.ListArray.from_arrays(
        np.append(offsets, len(order)).astype(np.int32), sources.dictionary.take(order)
    )
    routes = pa.StructArray.from_arrays(
        [pa.array(block_ids), block_sources], ["block", "sources"]
    )

    source_rows = np.argsort(order).astype(np.int32)[sources.indices.to_numpy()]
    target_rows = targets.indices.to_numpy()
    weights = edges["weight"].to_numpy()
    encoded_edges = _encode(
        pa.table({"source": source_rows, "target": target_rows, "weight": weights})
    )
    totals = np.bincount(target_rows), np.bincount(target_rows, weights).astype(
        np.int64
    )
    yield [edges["part"][0].as_py()], _to_single_list_array(routes), [
        encoded_edges
    ], *map(_to_single_list_array, (targets.dictionary, *totals))


def _route_node_values(routes: pa.Table, nodes: pa.Table) -> pa.Table:
    row_indices = pc.index_in(
        pc.list_flatten(routes["sources"]), nodes["source"].combine_chunks()
    )
    requested_values = nodes.drop_columns(["source", "block"]).take(row_indices)
    values = _encode_runs(
        requested_values, pc.list_value_length(routes["sources"]).to_numpy()
    )
    return pa.table(
        {
            "to": routes["part"],
            "block": routes["block"],
            "values": pa.array(values, pa.binary()),
        }
    )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_runs(table: pa.Table, lengths: np.ndarray) -> list[bytes]:
    return [
        _encode(table.slice(end - length, length))
        for end, length in zip(np.cumsum(lengths), lengths)
    ]


def _encode(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _decode(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        value.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
