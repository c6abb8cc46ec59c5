"""A multiple instance classifier that learns an attention weight for each instance in a bag.

Implements the gated attention pooling of Ilse et al., "Attention-based Deep Multiple Instance
Learning" (2018). Bags are passed as one matrix of instances and an array of bag offsets. Bags
must not be empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
)

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_STEP = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.003
# Prevents standardization from amplifying features with near-zero variance in the training data.
MIN_STD = 0.1


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


class GatedAttention:
    """Encodes each instance, applies attention pooling per bag, and scores the pooled vector."""

    def __init__(self, n_features: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._mean = np.float32(0)
        self._spread = np.float32(1)
        shapes = {
            "encoder": (n_features, ENCODING_SIZE),
            "content": (ENCODING_SIZE, ATTENTION_SIZE),
            "gate": (ENCODING_SIZE, ATTENTION_SIZE),
            "attention": (ATTENTION_SIZE,),
        }
        weights = {
            name: self._random.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            name: np.zeros(ENCODING_SIZE) for name in ("encoder_bias", "output")
        } | {"output_bias": np.zeros(1)}
        self.weights = {
            name: param.astype(np.float32) for name, param in weights.items()
        }

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 (0.5 before training) and each instance's attention weight."""
        result = self._forward(instances, offsets)
        return result.probabilities, result.attention

    def fit(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
    ) -> None:
        """Minimize the bag-level cross-entropy with Adam, decaying the learning rate linearly to zero."""
        self._mean, self._spread = instances.mean(axis=0), instances.std(
            axis=0
        ) + np.float32(MIN_STD)
        bag_sizes = np.diff(offsets)
        first_moment = dict.fromkeys(self.weights, 0)
        second_moment = dict.fromkeys(self.weights, 0)
        for step in range(1, steps + 1):
            batch_indices = self._random.choice(
                len(labels), min(BAGS_PER_STEP, len(labels)), replace=False
            )
            batch = instances[
                concat_ranges(offsets[batch_indices], bag_sizes[batch_indices])
            ]
            gradients = self.gradients(
                batch,
                lengths_to_offsets(bag_sizes[batch_indices]),
                labels[batch_indices],
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, param in self.weights.items():
                gradient = gradients[name] + (
                    0 if name.endswith("bias") else WEIGHT_DECAY * param
                )
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                param -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-6)
                )
                # Flush to zero: unused weights would decay to subnormal floats, which make arithmetic very slow.
                param[np.abs(param) < 1e-10] = 0

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each entry of `weights`."""
        weights = self.weights
        bag_indices = parent_indices(offsets)
        inputs, encoded, content, gate, attention, pooled, probabilities = (
            self._forward(instances, offsets)
        )
        d_logit = (probabilities - labels) / len(labels)
        d_scores = (
            d_logit[bag_indices]
            * attention
            * ((encoded - pooled[bag_indices]) @ weights["output"])
        )
        d_gated = np.outer(d_scores, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(d_logit[bag_indices] * attention, weights["output"])
        d_encoded = (
            d_encoded + d_content @ weights["content"].T + d_gate @ weights["gate"].T
        ) * (1 - encoded**2)
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_scores @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, instances: np.ndarray, offsets: np.ndarray) -> _ForwardPass:
        weights = self.weights
        bag_indices = parent_indices(offsets)
        bag_starts = offsets[:-1]
        inputs = (instances - self._mean) / self._spread
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        scores = (content * gate) @ weights["attention"]
        attention = np.exp(
            scores - np.maximum.reduceat(scores, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        probabilities = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(
            inputs, encoded, content, gate, attention, pooled, probabilities
        )
