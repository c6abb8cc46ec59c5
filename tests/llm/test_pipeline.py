"""Test that every pipeline stage is applied and that all queries handle empty tables."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from tests.llm.odd_corpus import write_corpus
from tests.support import collect_rows
from tillwise.llm import queries
from tillwise.llm.packing import assemble_sequences, tokenize_into_pieces
from tillwise.llm.tokenizer import Vocabulary

QUERIES = [
    corpus_pipeline.run,
    queries.pattern_packing,
    queries.log_bilinear_scores,
    queries.temperature_mix,
    queries.embedding_duplicates,
    queries.text_duplicates,
    queries.document_languages,
    queries.token_store_round_trip,
    queries.web_archive_round_trip,
    queries.quality_scores,
    queries.nearest_embeddings,
]


def test_each_stage_receives_previous_stage_output(
    spark, corpus_dir, documents, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.dtypes == documents.dtypes
            stage_inputs[name] = Counter(
                doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
            )
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)

    _, quality_filtered, language_filtered, deduplicated, mixed = stage_inputs.values()
    clean_ids = {doc_id for doc_id in range(280) if doc_id % 7}
    assert set(quality_filtered) & set(range(280)) == clean_ids
    assert (
        clean_ids
        <= set(language_filtered)
        <= set(quality_filtered) - set(range(300, 306))
    )
    assert set(language_filtered) - set(deduplicated) == {2**62} and set(
        deduplicated.values()
    ) == {1}
    assert set(mixed) < set(deduplicated) and max(mixed.values()) > 1
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_rows(
                packed_df.filter("piece = 0").select("doc_id")
            )
        )
        == mixed
    )


def test_packing_stage_preserves_all_tokens_for_sequence_assembly(
    spark, corpus_dir, documents
):
    packed_df = corpus_pipeline.pack(spark, documents, corpus_dir)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for row in packed_df.collect():
        ids = bytes(
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        )
        assert row.ids_crc32 == zlib.crc32(ids)
        actual[row.doc_id, row.piece, ids] += 1
    pieces_df = tokenize_into_pieces(
        documents,
        Vocabulary.load(spark, "word_bpe_49k.json", 1, None),
        queries.SEQUENCE_TOKENS,
    )
    assert actual == Counter(
        (row.doc_id, row.piece, bytes(row.ids)) for row in pieces_df.collect()
    )


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    input_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: collect_rows(query(spark.newSession(), input_dir)), QUERIES
        )
        assert list(results) == [[]] * len(QUERIES)
