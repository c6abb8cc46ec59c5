"""Document quality scoring with multiple-instance learning.

Labels are assigned per document, but quality problems are often confined to a few passages. Each
passage is encoded, a gated attention network learns passage weights from the document labels, and
the document is scored from the weighted mean of its passages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import binary_array, byte_view
from tillwise.llm.attention import GatedAttention
from tillwise.llm.passages import N_FEATURES, extract_passage_features
from tillwise.llm.tasks import map_texts, text_or_empty, split_text_batches
from tillwise.operators.batches import Batches, map_batches
from tillwise.sources.scratch import ScratchTable


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier that uses only the document text as input."""

    network: GatedAttention

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is high quality. Null or empty text is scored as one empty passage."""
        broadcast_network = SparkSession.active().sparkContext.broadcast(self.network)

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_network.value.predict(*extract_passage_features(texts))[0],
                pa.float64(),
            )

        return map_texts(text, predict_probabilities, "double")

    def attention(self, text: Column | str = "text") -> Column:
        """Return the attention weight of each equal-length passage, to help explain the text's score."""
        broadcast_network = SparkSession.active().sparkContext.broadcast(self.network)

        def compute_attention_weights(texts: pa.Array) -> pa.Array:
            features, offsets = extract_passage_features(texts)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                broadcast_network.value.predict(features, offsets)[1],
            )

        return map_texts(text, compute_attention_weights, "array<float>")


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 80_000,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train a model on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `quality`: 1 for good, 0 for bad).

    The network is fitted on a bounded sample. Whole documents are taken in a seeded random order,
    up to `max_documents` documents or `max_passages` passages in total.

    Labels with a null id or quality are ignored, and multiple labels for an id are averaged.
    Document rows with duplicate ids are separate examples. Other columns are ignored. With no
    training examples, the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    mean_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .withColumn("draw", _sampling_hash(seed))
    )
    sample = F.broadcast(mean_labels.orderBy("draw", "doc_id").limit(max_documents))
    texts = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("doc_id", "label", text_or_empty())
    )
    bags = ScratchTable(
        map_batches(
            texts,
            _extract_features,
            "doc_id long, label double, n_passages long, passages binary",
        )
    )
    examples = _limit_to_passage_budget(bags.rows, max_passages, seed).toArrow()
    bags.drop()

    network = GatedAttention(N_FEATURES, seed)
    if examples.num_rows:
        examples = examples.sort_by(
            [("doc_id", "ascending"), ("passages", "ascending")]
        )
        feature_bytes, offsets = byte_view(examples["passages"].combine_chunks())
        features = feature_bytes.view(np.float16).reshape(-1, N_FEATURES)
        targets = examples["label"].to_numpy().astype(np.float32)
        network.fit(
            features.astype(np.float32), offsets // features.strides[0], targets, steps
        )
    return QualityModel(network)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose `text` scores at least `min_score`, with their columns unchanged."""
    return documents.filter(model.score("text") >= min_score)


def _extract_features(batches: Batches) -> Iterator[Sequence]:
    for batch in split_text_batches(batches):
        features, offsets = extract_passage_features(batch["text"])
        packed_features = binary_array(
            features.astype(np.float16).ravel(), offsets * N_FEATURES
        )
        yield batch["doc_id"], batch["label"], np.diff(offsets), packed_features


def _limit_to_passage_budget(
    bags: DataFrame, max_passages: int, seed: int
) -> DataFrame:
    """Return the first documents in sampling order whose cumulative passage count is at most `max_passages`."""
    passage_counts = (
        bags.groupBy("doc_id")
        .agg(F.sum("n_passages").alias("n"))
        .filter(F.col("n") <= max_passages)
    )
    running_totals = passage_counts.withColumn(
        "n", F.sum("n").over(Window.orderBy(_sampling_hash(seed), "doc_id"))
    )
    return bags.join(
        F.broadcast(running_totals.filter(F.col("n") <= max_passages)),
        "doc_id",
        "left_semi",
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))
