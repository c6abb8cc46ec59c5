"""Near-duplicate document clustering using LSH on ProbMinHash sketches, with exact verification.

1. Sketch every text and keep one representative of each group with identical shingles.
2. Bucket sketches that match on a whole band. Only texts that share a bucket are read again.
3. Compare each member of a large bucket with a single leader first. This connects a large
   group of near-duplicates in linear time.
4. Compare the remaining unconnected pairs in each bucket by sketch, in tiles of bounded size.
   Buckets are never capped, and members of a bucket's largest cluster are not compared with each other.
5. Verify every edge on the full texts. The clusters are the connected components of these edges.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, product
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from tillwise.functions.numbers import total
from tillwise.llm.probminhash import Shingles, probability_jaccard, shingle, sketch
from tillwise.llm.selection import IdList
from tillwise.llm.tasks import (
    SMALL_BATCH_BYTES,
    repartition_and_sort,
    text_or_empty,
    split_text_batches,
)
from tillwise.operators.batches import Batches, map_batches
from tillwise.operators.components import connected_components
from tillwise.operators.joins import HotKeys, find_hot_keys_from_counts, lookup
from tillwise.sources.scratch import ScratchTable, compact_for_write, materialize

# Documents on each side of a tile. Approximate, because chunks are assigned by hash.
CHUNK = 128
# Pairs whose sketches fall short of the threshold by this many standard deviations are not verified.
SKETCH_MARGIN = 5
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The defaults miss about 5 in a million pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_registers: int = 5

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_registers

    @property
    def min_agreement(self) -> float:
        expected = self.n_registers * self.threshold
        return expected - SKETCH_MARGIN * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster (`doc_id`, `text`) rows and return `doc_id`, `class_id`, `kept` and `n_rows` per document.

    `class_id` is the smallest id in the cluster, and that document is marked `kept`. A text shorter
    than one shingle matches only texts with the same words, so null, empty and blank texts form
    one cluster. Rows that share an id count as one document with the edges of all its texts, and
    `n_rows` counts them. Rows with a null id are excluded. Other columns are ignored.
    """
    texts = documents.filter(F.isnotnull("doc_id")).select("doc_id", "text")
    signature_fn = partial(_compute_signatures, similarity=similarity)
    signatures = materialize(
        map_batches(
            texts.select("doc_id", text_or_empty()),
            signature_fn,
            "doc_id long, digest string, sketch binary",
        )
    )
    signature_counts = signatures.groupBy("digest", "sketch").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    distinct = ScratchTable(
        signature_counts, n=F.count("*"), n_rows=total("n"), largest=F.max("n")
    )

    representatives = distinct.rows.filter(F.col("n") > 1).select(
        "digest", "n", F.col("doc_id").alias("neighbour")
    )
    hot_keys = find_hot_keys_from_counts(
        representatives.drop("neighbour"),
        distinct.metrics["n_rows"],
        distinct.metrics["largest"],
    )
    exact_edges = lookup(
        signatures.select("digest", F.col("doc_id").alias("node")),
        representatives,
        "digest",
        hot_keys,
    )
    id_counts = signatures.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    has_duplicate_ids = id_counts.filter(F.col("n_rows") > 1).count() > 0
    near_edges = _find_near_duplicate_edges(
        distinct.rows, distinct.metrics["n"], texts, has_duplicate_ids, similarity
    )
    roots = connected_components(
        exact_edges.select("node", "neighbour").union(near_edges)
    )

    clusters = _with_class_id(id_counts, roots)
    return clusters.select(
        "doc_id",
        "class_id",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row per cluster and all rows with a null id.

    The row with the smallest id is kept. If that id is duplicated, a row whose text sorts first is kept.
    """
    clusters = cluster_near_duplicates(documents, similarity)
    duplicates = materialize(clusters.filter(~F.col("kept") | (F.col("n_rows") > 1)))
    unaffected_rows = IdList(duplicates).remove_from(documents)
    kept_duplicate_ids = IdList(duplicates.filter("kept"))
    if not kept_duplicate_ids.count:
        return unaffected_rows
    rows = kept_duplicate_ids.pick(documents).select(
        "doc_id", text_or_empty(), F.struct("*").alias("row")
    )
    return unaffected_rows.union(
        rows.groupBy("doc_id").agg(F.min_by("row", "text").alias("row")).select("row.*")
    )


def _find_near_duplicate_edges(
    sketches: DataFrame,
    n_distinct: int,
    texts: DataFrame,
    has_duplicate_ids: bool,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified (`node`, `neighbour`) edges that span the clusters of the distinct texts."""
    band_bytes = 2 * similarity.band_registers
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.n_bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("sketch", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = banded.select("doc_id", "band", bucket.alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    shared_buckets = ScratchTable(
        bucket_sizes.filter(F.col("size") > 1), largest=F.max("size")
    )
    max_bucket_size = shared_buckets.metrics["largest"] or 0
    hot_keys = find_hot_keys_from_counts(
        shared_buckets.rows.select("bucket", "size"),
        n_distinct * similarity.n_bands,
        max_bucket_size,
    )
    members = materialize(lookup(entries, shared_buckets.rows, "bucket", hot_keys))

    member_texts = (
        IdList(members.select("doc_id").distinct())
        .pick(texts)
        .select("doc_id", text_or_empty())
    )
    # All texts for an id go to the same job, so deduplicate identical rows first to avoid skew.
    candidate_texts = materialize(
        member_texts.distinct() if has_duplicate_ids else member_texts
    )
    if max_bucket_size > CHUNK:
        roots = connected_components(
            _verify(_find_leader_candidates(members), candidate_texts, similarity)
        )
        clustered = materialize(
            compact_for_write(_with_class_id(members.drop("size", "leader"), roots))
        )
        return _verify(
            _find_remaining_candidates(clustered, sketches, hot_keys, similarity),
            candidate_texts,
            similarity,
        ).union(roots)
    singletons = members.withColumn("class_id", F.col("doc_id"))
    return _verify(
        _find_remaining_candidates(singletons, sketches, hot_keys, similarity),
        candidate_texts,
        similarity,
    )


def _with_class_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        roots.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left"
    )
    return joined.withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")


def _find_leader_candidates(members: DataFrame) -> DataFrame:
    """Pair each member of a large bucket with the leader it shares the most large buckets with."""
    followers = members.filter(
        (F.col("size") > CHUNK) & (F.col("doc_id") != F.col("leader"))
    )
    assignments = followers.groupBy("doc_id").agg(
        F.mode("leader", True).alias("leader"), F.max("size").alias("size")
    )
    # Salt each leader's followers into jobs of about one chunk, and replicate the leader to each job.
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / CHUNK))
    jobs = materialize(
        compact_for_write(assignments.withColumn("job", F.xxhash64("leader", salt)))
    )
    leaders = (
        jobs.select("job", "leader")
        .distinct()
        .select("job", "leader", F.array().cast("array<long>"))
    )
    return jobs.select("job", "doc_id", F.array("leader").alias("partners")).union(
        leaders
    )


def _find_remaining_candidates(
    members: DataFrame,
    sketches: DataFrame,
    hot_keys: HotKeys,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find all pairs with similar sketches that share a bucket but are not yet in the same cluster."""
    cluster_sizes = members.groupBy("bucket", "class_id").agg(F.count("*").alias("n"))
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max_by("class_id", "n").alias("core"),
        F.ceil(F.max("n") / CHUNK).alias("core_chunks"),
        F.ceil((F.sum("n") - F.max("n")) / CHUNK).alias("other_chunks"),
        (F.sum("n") <= CHUNK).alias("is_whole"),
    )
    unresolved = lookup(
        members,
        materialize(compact_for_write(bucket_stats.filter(F.col("other_chunks") > 0))),
        "bucket",
        hot_keys,
    )

    # Chunks of the largest cluster are numbered last and paired only with chunks outside that cluster.
    doc_hash = F.xxhash64("doc_id")
    n_other = F.col("other_chunks")
    in_core = (F.col("class_id") == F.col("core")) & ~F.col("is_whole")
    chunk = F.when(in_core, n_other + F.pmod(doc_hash, "core_chunks")).otherwise(
        F.pmod(doc_hash, n_other)
    )
    n_paired_chunks = F.when(in_core | F.col("is_whole"), n_other).otherwise(
        n_other + F.col("core_chunks")
    )
    chunk_pairs = unresolved.join(
        sketches.select("doc_id", "sketch"), "doc_id"
    ).withColumns(
        {"chunk": chunk, "met": F.explode(F.sequence(F.lit(0), n_paired_chunks - 1))}
    )
    tiles = chunk_pairs.select(
        F.xxhash64("bucket", F.least("chunk", "met"), F.greatest("chunk", "met")).alias(
            "job"
        ),
        "band",
        F.signum(F.col("chunk") - F.col("met")).cast("int").alias("side"),
        "doc_id",
        "class_id",
        "sketch",
    )
    compare_fn = partial(_compare_sketches, similarity=similarity)
    return map_batches(
        repartition_and_sort(tiles, ["job"], "doc_id"),
        compare_fn,
        "job long, doc_id long, partners array<long>",
    )


def _verify(
    trials: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges for (`job`, `doc_id`, `partners`) candidates. Each partner needs its own row in the same job."""
    jobs = repartition_and_sort(trials.join(texts, "doc_id"), ["job"], "doc_id")
    return map_batches(
        jobs,
        partial(_compare_texts, similarity=similarity),
        "node long, neighbour long",
    )


def _compute_signatures(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Sequence]:
    for batch in split_text_batches(batches, SMALL_BATCH_BYTES):
        shingled = shingle(batch["text"], similarity.shingle_words)
        digests = [
            xxh3_128_hexdigest(b"".join(shingled.of_text(i)))
            for i in range(batch.num_rows)
        ]
        sketches = sketch(shingled, similarity.n_registers)
        yield batch["doc_id"], digests, [registers.tobytes() for registers in sketches]


def _compare_sketches(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Sequence]:
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in batches
    )
    rows = (row for batch_columns in columns for row in zip(*batch_columns))
    tiles = groupby(rows, itemgetter(0, 1))
    return _batch_rows(
        (job, *candidate)
        for (job, band), tile in tiles
        for candidate in _find_close_pairs(tile, band, similarity)
    )


def _find_close_pairs(
    tile: Iterable[tuple], band: int, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched document in a tile with its preceding partners. A pair counts only in its first shared band."""
    _, _, sides, doc_ids, class_ids, sketches = zip(*tile)
    shape = (len(doc_ids), similarity.n_bands, similarity.band_registers)
    registers = (
        np.frombuffer(b"".join(sketches), np.uint16)
        .reshape(shape)
        .transpose(1, 2, 0)
        .copy()
    )
    matches = registers[:, :, :, None] == registers[:, :, None, :]
    is_candidate = matches.sum(axis=(0, 1), dtype=np.uint16) >= similarity.min_agreement
    is_candidate &= ~matches[:band].all(axis=1).any(axis=0) & np.not_equal.outer(
        class_ids, class_ids
    )
    if is_candidate.any():
        is_candidate &= np.add.outer(sides, sides) == 0
        doc_ids = np.array(doc_ids)
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield doc_ids[row], doc_ids[:row][is_candidate[row, :row]]


def _compare_texts(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Sequence]:
    def iter_shingled_rows() -> Iterator[tuple]:
        for batch in split_text_batches(batches, SMALL_BATCH_BYTES):
            shingled = shingle(batch["text"], similarity.shingle_words)
            columns = (
                batch[name].to_pylist() for name in ("job", "doc_id", "partners")
            )
            yield from zip(*columns, map(shingled.of_text, range(batch.num_rows)))

    jobs = groupby(iter_shingled_rows(), itemgetter(0))
    return _batch_rows(
        edge
        for _, job_rows in jobs
        for edge in _find_spanning_edges(job_rows, similarity.threshold)
    )


def _find_spanning_edges(
    job_rows: Iterable[tuple], threshold: float
) -> Iterator[tuple[int, int]]:
    """Verify a job's pairs and link each document to its cluster's smallest id. Union-find skips connected pairs."""
    shingles_by_doc: dict[int, list[Shingles]] = defaultdict(list)
    partners_by_doc = defaultdict(set)
    for _, doc_id, partners, shingles in job_rows:
        shingles_by_doc[doc_id].append(shingles)
        partners_by_doc[doc_id].update(partners)

    parents = {doc_id: doc_id for doc_id in shingles_by_doc}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            parents[doc_id] = parents[parents[doc_id]]
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, partners in partners_by_doc.items():
        for partner in sorted(partners):
            low, high = sorted((find_root(doc_id), find_root(partner)))
            pairs = product(shingles_by_doc[doc_id], shingles_by_doc[partner])
            if low != high and any(
                probability_jaccard(*pair) >= threshold - 1e-12 for pair in pairs
            ):
                parents[high] = low
    return (
        (doc_id, find_root(doc_id))
        for doc_id in shingles_by_doc
        if find_root(doc_id) != doc_id
    )


def _batch_rows(rows: Iterator[tuple]) -> Iterator[Sequence]:
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield zip(*batch)
