"""Test that the language model avoids redundant computation and that its optimizations preserve results."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tillwise.llm import word_index
from tillwise.llm.log_bilinear import Parameters, Predictor
from tillwise.llm.word_index import WordIndex

N_UNITS = 400


def make_random_network(scale: float) -> Parameters:
    network = Parameters.initial(np.full(N_UNITS, 1 / N_UNITS), 8, seed=0)
    rng = np.random.default_rng(1)
    for table in network.tables.values():
        table += scale * rng.standard_normal(table.shape, np.float32)
    return network


@pytest.mark.parametrize(("scale", "bias"), [(0.3, 0), (0.3, -150), (0.3, 150), (2, 0)])
def test_log_probabilities_match_reference_two_level_softmax(scale, bias):
    network = make_random_network(scale)
    examples = np.random.default_rng(2).integers([30, 30, N_UNITS], size=(3000, 3))
    for name in ("class_outputs", "outputs"):
        network.tables[name][:, -1] += bias
    predicted = network.predict(examples[:, :2])[1].astype(float)
    targets = examples[:, 2]
    rows = np.arange(len(examples))
    classes = network.classes[targets]
    class_logits = predicted @ network.tables["class_outputs"].T
    unit_logits = np.where(
        network.classes == classes[:, None],
        predicted @ network.tables["outputs"].T,
        -np.inf,
    )
    expected = class_logits[rows, classes] - np.logaddexp.reduce(class_logits, axis=1)
    expected += unit_logits[rows, targets] - np.logaddexp.reduce(unit_logits, axis=1)
    assert np.allclose(
        Predictor.of(network).log_probabilities(examples),
        expected,
        rtol=1e-5,
        atol=1e-4,
    )


def test_repeated_context_is_normalized_once(monkeypatch):
    predictor = Predictor.of(make_random_network(0.3))
    sizes = []
    original_exp = np.exp
    monkeypatch.setattr(
        np,
        "exp",
        lambda logits, **kwargs: sizes.append(logits.size)
        or original_exp(logits, **kwargs),
    )
    predictor.log_probabilities(np.array([(3, 7, unit) for unit in range(N_UNITS)] * 5))
    assert sum(sizes) == len(predictor.model.tables["class_outputs"]) + N_UNITS


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_word_index_returns_only_exact_matches(monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(
            word_index, "hash_words", lambda words: np.zeros(len(words), np.uint64)
        )
    vocabulary = [
        "a",
        "a\0",
        " ",
        "žluťoučký",
        "12345678",
        "123456789",
        "x" * 40,
        "x" * 20 + "y" + "x" * 19,
    ]
    query_words = pa.array(["b", *reversed(vocabulary), "1234567", "x" * 41, ""])
    query_indices, vocab_indices = WordIndex.of(pa.array(vocabulary)).find(query_words)
    assert (query_indices.tolist(), vocab_indices.tolist()) == (
        list(range(1, 9)),
        list(range(7, -1, -1)),
    )
    assert not len(WordIndex.of(pa.array([], pa.string())).find(query_words)[0])


def test_small_lookup_does_not_scan_large_index():
    index = WordIndex.of(pa.array([f"word{i}" for i in range(200_000)]))
    query_words = pa.array(["x", "word70000"])
    assert len(np.unique(index.hashes)) == 200_000
    assert [indices.tolist() for indices in index.find(query_words)] == [[1], [70_000]]
    tracemalloc.start()
    try:
        index.find(query_words)
        assert tracemalloc.get_traced_memory()[1] < 50_000
    finally:
        tracemalloc.stop()
