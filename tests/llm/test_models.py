"""Test the language model, language filters and quality classifier against reference results and held-out data."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.odd_corpus import (
    is_held_out,
    generate_text,
    run_corpus_sql,
    corrupt_text,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tillwise.llm import language_id, queries, statements
from tillwise.llm.attention import GatedAttention
from tillwise.llm.language_id import (
    LanguageFilters,
    filter_by_language,
    train_language_filters,
)
from tillwise.llm.language_model import StoredNetwork, train_language_model
from tillwise.llm.log_bilinear import Parameters, Predictor, Trainer, build_trigrams
from tillwise.llm.passages import extract_passage_features
from tillwise.llm.quality import filter_by_quality, train_quality_model
from tillwise.sources.scratch import create_temporary_folder


def test_network_learns_word_order_and_probabilities_sum_to_one():
    n_units, frequencies = 12, np.full(12, 1 / 12)
    examples = build_trigrams(
        np.arange(24_000) * 5 % n_units, np.array([0, 24_000]), n_units
    )
    trainer = Trainer(Parameters.initial(frequencies, 8, seed=0), frequencies, [0])
    trainer.learn(examples)
    predictor = Predictor.of(trainer.parameters)
    assert trainer.n_examples == len(examples)
    assert np.exp(predictor.log_probabilities(examples[2:])).min() > 0.9

    all_trigrams = np.indices((n_units + 1, n_units + 1, n_units)).reshape(3, -1).T
    probabilities = np.exp(predictor.log_probabilities(all_trigrams)).reshape(
        -1, n_units
    )
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-4)


def test_training_task_peak_memory_is_below_half_the_network_size(spark):
    n_units = 400_000
    frequencies = np.full(n_units, 1 / n_units)
    initial_params = Parameters.initial(frequencies, 16, seed=0)
    stored_network = StoredNetwork.write(
        create_temporary_folder(spark, "network"), initial_params
    )
    examples = build_trigrams(np.arange(4000) * 7 % 500, np.array([0, 4000]), n_units)
    tracemalloc.start()
    try:
        trainer = Trainer(stored_network.open(), frequencies, [0])
        trainer.learn(examples)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes < sum(table.nbytes for table in initial_params.tables.values()) / 2
    )

    dense_trainer = Trainer(initial_params, frequencies, [0])
    dense_trainer.parameters.tables.update(
        {name: table.copy() for name, table in initial_params.tables.items()}
    )
    dense_trainer.learn(examples)
    for name, table in dense_trainer.parameters.tables.items():
        assert np.array_equal(trainer.parameters.tables[name][:], table)
        assert not np.array_equal(initial_params.tables[name], table)


def test_edge_case_token_counts_are_exact_when_most_words_require_a_join(
    documents, document_rows
):
    def tokenize(text: str | None) -> list[bytes]:
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]

    counts = Counter(
        token
        for _, text, _, source in document_rows
        if source == "large"
        for token in tokenize(text)
    )
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in ((row[0], tokenize(row[1])) for row in document_rows)
    ]
    model = train_language_model(documents.where("source = 'large'"), min_count=100)
    assert (
        len(model.lexicon.words)
        == sum(n >= 100 for n in counts.values())
        < len(counts) / 10
    )
    scores = collect_rows(model.score(documents))
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    assert_same_rows([row[:4] for row in scores], expected)
    assert all(-math.inf < row[4] < 0 for row in scores)
    # Add-one smoothing: each word gets its count plus one, and each spelling unit reserves one for unseen words.
    assert model.unit_masses.sum() == counts.total() + len(counts) + 256


def test_distinguishes_words_with_same_prefix_and_count_in_large_vocabulary(spark):
    # Synthetic words: the paired words share their prefix and count, and 2,000 filler words are more frequent.
    rng = Random(20)
    filler = [f"{i}x" for i in range(2000)]
    phrases = filler + [f"first{i} second{i}" for i in range(8)]
    shuffled = [filler, *(rng.sample(phrases, len(phrases)) for _ in range(170))]
    train_df = make_df(
        spark, [(" ".join(text),) for text in shuffled], "text string"
    ).coalesce(1)
    eval_rows = [(8 * i + j, f"first{i} second{j}") for i in range(8) for j in range(8)]
    scored_df = train_language_model(train_df).score(
        make_df(spark, eval_rows, "doc_id long, text string")
    )
    scores = scored_df.toPandas().sort_values("doc_id").score.to_numpy().reshape(8, 8)
    assert scores.argmax(axis=1).tolist() == list(range(8))
    assert scores.diagonal().mean() - scores.mean() > 0.3


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores = queries.log_bilinear_scores(spark, medium_dir).toPandas()
    held_out_ids = pa.table(
        {"doc_id": [doc_id for doc_id in scores.doc_id if is_held_out(doc_id, 7)]}
    )
    query = f"SELECT * FROM ({statements.UNIGRAM_SCORES_SQL}) ORDER BY doc_id"
    expected = np.array(
        run_corpus_sql(medium_dir, query, held_out_ids=held_out_ids), float
    )
    assert np.allclose(
        scores.sort_values("doc_id").drop(columns="score").to_numpy(float),
        expected,
        rtol=1e-10,
    )
    held_out = scores[scores.held_out]
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.15


def test_identifies_languages_of_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).toPandas()
    predictions = predictions.merge(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    assert predictions.held_out.tolist() == [
        is_held_out(doc_id, 4) for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99
    assert predictions.score.between(0, 1).all()


def test_language_filter_handles_edge_case_texts_and_drops_other_languages(
    documents, document_rows
):
    filters = train_language_filters(documents.where("doc_id % 2 = 0"))
    actual = {
        doc_id: tuple(result)
        for doc_id, result in documents.select(
            "doc_id", filters.identify("text")
        ).collect()
    }
    assert [actual[doc_id] for doc_id in range(300, 305)] == [("und", 0)] * 4 + [
        ("ka", 0)
    ]
    assert all(
        actual[doc_id][0] == lang for doc_id, _, lang, _ in document_rows if lang
    )
    assert_same_rows(
        filter_by_language(documents, filters), documents.where("lang IS NOT NULL")
    )
    assert_same_rows(
        filter_by_language(documents, filters, ["vé"]), documents.where("lang = 'vé'")
    )


def test_drops_unlabelled_language_with_same_alphabet(spark):
    # Two synthetic languages with overlapping syllables.
    def generate_from_syllables(syllables: str) -> str:
        return " ".join(
            "".join(rng.choices(syllables.split(), k=3)) for _ in range(2000)
        )

    rng = Random(19)
    rows = [
        ("ka", generate_from_syllables("ka ki ro mu ta no")),
        (None, generate_from_syllables("ka ki ro mu le su pe")),
    ]
    texts_df = make_df(spark, rows, "lang string, text string")
    filters = train_language_filters(texts_df)
    assert filters.shares(pa.array([rows[1][1]])).item() > 0.25
    assert collect_rows(filter_by_language(texts_df, filters)) == rows[:1]


def test_ngram_counts_are_independent_of_batch_slicing(monkeypatch):
    monkeypatch.setattr(language_id, "SMALL_BATCH_BYTES", 600)
    monkeypatch.setattr(language_id, "SLICES_PER_TALLY", 3)
    rng = Random(18)
    rows = [
        *((lang, generate_text(rng, 40, lang)) for lang in ["ka", "vé"] * 20),
        ("ka", ""),
        ("none", "12 34"),
    ]
    expected, actual = Counter(), Counter()
    for lang, text in rows:
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        expected.update(
            (lang, int.from_bytes(normalized[i : i + 4], "little"))
            for i in range(len(normalized) - 3)
        )

    batch = pa.record_batch(
        [list(column) for column in zip(*rows)], names=["lang", "text"]
    )
    for langs, ngrams, counts in language_id._count_ngrams([batch]):
        actual.update(
            dict(zip(zip(langs.to_pylist(), ngrams.tolist()), counts.tolist()))
        )
    assert actual == expected


def test_distinguishes_more_than_eight_languages(spark):
    rng = Random(6)
    alphabets = [
        [chr(0x430 + 3 * i + offset) for offset in range(3)] for i in range(11)
    ]
    rows = [
        (f"l{i}", "".join(rng.choices([*alphabet, " "], k=400)))
        for i, alphabet in enumerate(alphabets)
    ]
    texts_df = make_df(spark, rows, "lang string, text string")
    assert (
        texts_df.where(
            train_language_filters(texts_df).identify("text")["lang"] == F.col("lang")
        ).count()
        == 11
    )


def test_language_scores_correct_for_bloom_filter_false_positives():
    bit_plane = (np.random.default_rng(7).random((1, 1 << 16)) < 0.7).astype(np.uint8)
    text = "".join(Random(7).choices("abcdefghijklmnopqrstuvwxyz ", k=50_000))
    uncorrected, corrected = (
        LanguageFilters(("any",), bit_plane, np.array([rate]))
        .shares(pa.array([text]))
        .item()
        for rate in (0, 0.7**3)
    )
    assert uncorrected > 0.3 and corrected < 0.02


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    network = GatedAttention(5)
    network.weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in network.weights.items()
    }
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        probabilities = network.predict(features, offsets)[0]
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for name, gradient in network.gradients(features, offsets, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = ["", generate_text(Random(9), 300), "a a a a", "", "é" * 700, "a a a a"]
    batched, offsets = extract_passage_features(pa.array(texts))
    assert np.array_equal(
        batched,
        np.concatenate(
            [extract_passage_features(pa.array([text]))[0] for text in texts]
        ),
    )
    assert np.diff(offsets).tolist() == [
        max(-(-len(text.encode()) // 512), 1) for text in texts
    ]


def test_predicts_quality_of_held_out_documents(spark, medium_dir):
    scored = queries.quality_scores(spark, medium_dir).toPandas()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_attention_detects_corrupted_passage_at_end_of_text(
    spark_at_scale, corpus_dir, documents
):
    labels_df = spark_at_scale.read.parquet(f"{corpus_dir}/labels.parquet")
    model = train_quality_model(documents, labels_df, max_documents=220, steps=300)
    assert (
        documents.where(model.score("text").between(0, 1)).count() == documents.count()
    )

    text = generate_text(Random(10), 600)
    eval_df = make_df(
        spark_at_scale,
        [(text, "good"), (corrupt_text(text), "bad")],
        "text string, score string",
    )
    assert collect_rows(filter_by_quality(eval_df, model, 0.7)) == [(text, "good")]
    _, (weights,) = eval_df.select(model.attention("text")).collect()
    assert len(weights) > 7 and sum(weights[-2:]) > 0.5
