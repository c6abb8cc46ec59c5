"""Test that token IDs match the reference tokenizer after sequence packing or a token store round trip."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tests.llm.odd_corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_df, collect_rows, count_scanned_rows
from tillwise.llm import queries, tokenizer
from tillwise.llm.packing import assemble_sequences, pack_pieces
from tillwise.llm.packing_plan import non_negative_least_squares, plan_layouts
from tillwise.llm.token_store import TokenStore
from tillwise.llm.tokenizer import SegmentEncoder, Vocabulary


def load(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(reference_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def encode_in_segments(encoder: SegmentEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segment_encoding_matches_full_text_encoding_when_cache_overflows(
    monkeypatch, name
):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_BYTES", 100_000)
    monkeypatch.setattr(tokenizer, "BLOCK_BYTES", 20_000)
    fragments = [*"  \n\t.,'sSa1éΣ東🚲\u00a0\u2003\u3000\u0085\u0301\x1c<"]
    fragments += [*"!_=|\u0338", "'re", "<|endoftext|>", " the"]
    rng, reference_tokenizer = Random(2), load(name)
    encoder = SegmentEncoder(reference_tokenizer.to_str())
    assert encoder.cuts_texts
    for _ in range(4):
        texts = EDGE_CASE_TEXTS[1:] + [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)
        ]
        assert encode_in_segments(encoder, texts) == [
            reference_token_ids(reference_tokenizer, text) for text in texts
        ]


def test_segmentation_is_disabled_for_tokenizer_with_prepend_normalizer():
    prefix_tokenizer = load("byte_bpe_50k.json")
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    encoder = SegmentEncoder(prefix_tokenizer.to_str())
    assert not encoder.cuts_texts
    assert encode_in_segments(encoder, ["one two", ""]) == [
        reference_token_ids(prefix_tokenizer, "one two"),
        [],
    ]


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(3)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 1, 12)
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() == 0 < solution.max()
    assert negative_gradient.max() < 1e-8
    assert np.allclose(negative_gradient[solution > 0], 0)


@pytest.mark.parametrize(
    ("lengths", "n_spare"),
    [
        (
            np.random.default_rng(4).lognormal(6.5, 1, 2_000_000).astype(int) % 4096
            + 1,
            10,
        ),
        (np.random.default_rng(5).integers(1, 40, 50_000), 1),
        (np.array([1229, 1229, 1638] * 1000), 0),
        (np.array([4096] * 7), 0),
    ],
    ids=["log-normal", "short", "defeats-best-fit-alone", "full"],
)
def test_layouts_pack_each_piece_once_with_near_minimal_sequence_count(
    lengths, n_spare
):
    histogram = np.bincount(lengths, minlength=4097)
    packed_histogram = np.zeros(4097, int)
    layouts = plan_layouts(histogram)
    for layout in layouts:
        assert sum(layout.lengths) <= 4096 and layout.repeats > 0
        np.add.at(packed_histogram, list(layout.lengths), layout.repeats)
    assert np.array_equal(packed_histogram, histogram)
    assert (
        sum(layout.repeats for layout in layouts) <= -(-lengths.sum() // 4096) + n_spare
    )


def test_packing_covers_all_edge_case_documents_without_gaps(
    spark_at_scale, corpus_dir, document_rows
):
    reference_tokenizer, expected = load("word_bpe_49k.json"), []
    for doc_id, text, *_ in document_rows:
        ids = [*reference_token_ids(reference_tokenizer, text), 1]
        pieces = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected += [
            (doc_id, i, i * 4096, len(piece), checksum(piece))
            for i, piece in enumerate(pieces)
        ]
    packed_rows = collect_rows(queries.pattern_packing(spark_at_scale, corpus_dir))
    assert_same_rows([row[:5] for row in packed_rows], expected)

    sequences = defaultdict(dict)
    for *_, length, _, sequence_id, offset, _ in packed_rows:
        sequences[sequence_id][offset] = length
    for lengths in sequences.values():
        *offsets, end = accumulate(
            (lengths[offset] for offset in sorted(lengths)), initial=0
        )
        assert offsets == sorted(lengths) and end <= 4096
    assert sum(map(len, sequences.values())) == len(packed_rows)
    assert len(sequences) == -(-sum(row[3] for row in expected) // 4096)


def test_frequent_lengths_are_packed_by_pattern_and_assembled_with_token_ids(spark):
    rows = [
        (doc_id, 0, n, bytes([n]) * 4 * n, "old", "x")
        for doc_id in range(60)
        for n in (3, 3, 4)
    ]
    pieces_df = make_df(
        spark,
        rows,
        "doc_id long, piece int, length long, ids binary, offset string, rank string",
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert Counter(collect_rows(packed_df.select("rank", "from_pattern"))) == {
        ("x", True): 180
    }
    sequences_df = assemble_sequences(packed_df).select("ids", "offsets")
    assert collect_rows(sequences_df) == [(b"\4" * 16 + b"\3" * 24, (0, 4, 7))] * 60
    with pytest.raises(ValueError, match="60 pieces"):
        pack_pieces(pieces_df, capacity=3)


def test_token_store_round_trip_returns_tokens_in_doc_id_order(
    spark_at_scale, corpus_dir, document_rows, tmp_path
):
    reference_tokenizer = load("byte_bpe_50k.json")
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(
        document_rows, key=lambda row: (row[0] is not None, row[0])
    ):
        ids = [*reference_token_ids(reference_tokenizer, text), 2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(
        queries.token_store_round_trip(spark_at_scale, corpus_dir, str(tmp_path)),
        expected,
    )

    shards = [orc.read_table(path) for path in sorted(tmp_path.glob("shards/*.orc"))]
    assert len(shards) > 1
    assert pa.concat_tables(shards)["doc_id"].to_pylist() == [
        row[0] for row in expected
    ]


def test_lookup_scans_one_row_group_and_stripes_are_read_in_parallel(spark, tmp_path):
    session = spark.newSession()
    sql_conf = {
        "adaptive.enabled": "false",
        "shuffle.partitions": "1",
        "files.maxPartitionBytes": "100k",
    }
    for key, value in sql_conf.items():
        session.conf.set(f"spark.sql.{key}", value)
    texts_df = (
        session.range(0, 12_000, 2)
        .select("id", F.sha1(F.col("id").cast("string")))
        .toDF("doc_id", "text")
    )
    vocabulary = Vocabulary.load(session, "byte_bpe_50k.json", 2)
    store = TokenStore(session, str(tmp_path)).write(
        texts_df, vocabulary, stripe_bytes=1 << 16, row_group=1000
    )

    (shard,) = Path(tmp_path).glob("shards/*.orc")
    assert orc.ORCFile(shard).nstripes > 1
    assert store.read().select(F.spark_partition_id()).distinct().count() > 1
    assert 0 < count_scanned_rows(store.find([5000])) <= 1000
    # An odd-numbered ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(store.find([5001])) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(texts_df, vocabulary)
