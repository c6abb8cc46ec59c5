"""A log-bilinear trigram model that predicts the next unit from the previous two.

Following Mnih and Hinton (2007), the context predicts a vector, and a candidate's score is its dot
product with that vector plus a bias. The softmax is class-factored: it predicts a class, then a unit
within it (Baltescu and Blunsom, 2015). Both levels are trained by noise-contrastive estimation (NCE;
Mnih and Teh, 2012) and normalised exactly at inference, so nothing sums over the whole vocabulary.

Unit IDs start at 0 and are contiguous within each class. One extra ID pads contexts at the start of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt
from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
)

NOISE_SAMPLES = 16
# Examples that share one draw of noise classes, so noise scores can be computed as matrix products.
EXAMPLES_PER_DRAW = 64
# Same-class examples that share one draw of noise units from that class.
EXAMPLES_PER_GROUP = 16
MAX_DRAWS_PER_STEP = 64
LEARNING_RATE = 0.1
INITIAL_ACCUMULATOR = 1.0
# Scores normalised per batch, sized to fit in the CPU cache.
SCORES_PER_BATCH = 3 << 14
VECTORS_PER_BATCH = 256
# Contexts per batch when computing predicted vectors.
CONTEXTS_PER_BATCH = 1 << 12
# A log-sum beyond this magnitude may have overflowed or underflowed, so it is recomputed in log space.
MAX_UNSHIFTED_LOGIT = 60
# Tables with one row per unit, which grow with the vocabulary.
UNIT_TABLES = ("inputs", "outputs")


def build_trigrams(units: np.ndarray, offsets: np.ndarray, n_units: int) -> np.ndarray:
    """Return a row of two context units and the target for each unit in the concatenated, non-empty texts."""
    lag1 = np.roll(units, 1)
    lag1[offsets[:-1]] = n_units
    lag2 = np.roll(lag1, 1)
    lag2[offsets[:-1]] = n_units
    return np.column_stack([lag2, lag1, units])


@dataclass(frozen=True)
class Parameters:
    """Weight tables keyed by name. Class c contains the units `class_offsets[c]:class_offsets[c + 1]`.

    Every unit has an input and an output embedding. The last column of an output embedding is its bias.
    """

    tables: dict[str, np.ndarray | CopyOnWriteTable]
    class_offsets: np.ndarray
    classes: np.ndarray

    @classmethod
    def initial(
        cls,
        frequencies: np.ndarray,
        vector_size: int,
        seed: int,
        class_offsets: np.ndarray | None = None,
    ) -> Parameters:
        """Initialise to the unigram model, with random context weights that have no effect yet.

        Classes are evenly sized by default.
        """
        rng = np.random.default_rng(seed)
        n_units = len(frequencies)
        if class_offsets is None:
            class_offsets = np.append(np.arange(0, n_units, isqrt(n_units)), n_units)
        classes = parent_indices(class_offsets).astype(np.int32)
        class_frequencies = np.add.reduceat(frequencies, class_offsets[:-1])

        def init_outputs(probabilities: np.ndarray) -> np.ndarray:
            return np.pad(
                np.log(probabilities).astype(np.float32)[:, None],
                ((0, 0), (vector_size, 0)),
            )

        tables = {
            "inputs": 0.1 * rng.standard_normal((n_units + 1, vector_size), np.float32),
            "positions": np.tile(np.eye(vector_size, dtype=np.float32), (2, 1)),
            "outputs": init_outputs(frequencies / class_frequencies[classes]),
            "class_outputs": init_outputs(class_frequencies),
        }
        return cls(tables, class_offsets, classes)

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each two-unit context's concatenated embeddings and its predicted vector, with a 1 for the bias."""
        embedded = (
            self.tables["inputs"].take(contexts, axis=0).reshape(len(contexts), -1)
        )
        return embedded, _project(embedded, self.tables["positions"])


class CopyOnWriteTable:
    """A writable overlay that stores only modified rows and reads all others from the original table."""

    def __init__(self, original: np.ndarray):
        self.shape = original.shape
        self._original = original
        # Slot 0 is a sentinel for rows that have never been written.
        self._slots = np.zeros(len(original), np.int32)
        self._written = np.zeros((1, self.shape[1]), original.dtype)
        self._n_slots = 1

    def take(self, rows: np.ndarray, axis: int = 0) -> np.ndarray:
        slots = self._slots.take(rows)
        values = self._written.take(slots, axis=axis)
        unwritten = np.flatnonzero(slots == 0)
        _put_rows(
            values, unwritten, self._original.take(rows.take(unwritten), axis=axis)
        )
        return values

    def __getitem__(self, rows: slice) -> np.ndarray:
        return self.take(np.arange(*rows.indices(self.shape[0])))

    def __setitem__(self, distinct_rows: np.ndarray, values: np.ndarray) -> None:
        slots = self._slots.take(distinct_rows)
        new = np.flatnonzero(slots == 0)
        slots[new] = self._slots[distinct_rows[new]] = np.arange(
            self._n_slots, self._n_slots + len(new)
        )
        self._n_slots += len(new)
        if self._n_slots > len(self._written):
            self._written.resize(
                (self._n_slots * 9 // 8, self.shape[1]), refcheck=False
            )
        _put_rows(self._written, slots, values)


class ActiveRows:
    """The table rows trained in one pass and their AdaGrad accumulators, stored contiguously for fast access.

    `places` maps each of `used_rows` to its index in the packed arrays.
    """

    def __init__(
        self,
        table: np.ndarray | CopyOnWriteTable,
        accumulators: np.ndarray,
        used_rows: np.ndarray | slice,
    ):
        is_used = np.zeros(len(accumulators), bool)
        is_used[used_rows] = True
        self.rows = np.flatnonzero(is_used)
        self.places = np.empty(len(accumulators), np.int32)
        self.places[self.rows] = np.arange(len(self.rows))
        self.values, self.energy = (
            table.take(self.rows, axis=0),
            accumulators[self.rows],
        )

    def descend(self, indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply an AdaGrad update to the packed rows at `indices`, which must be distinct."""
        accumulators = (
            self.energy.take(indices)
            + np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
        )
        self.energy[indices] = accumulators
        values = self.values.take(indices, axis=0)
        values -= np.einsum(
            "i,ij->ij",
            LEARNING_RATE / np.sqrt(INITIAL_ACCUMULATOR + accumulators),
            gradients,
        )
        _put_rows(self.values, indices, values)


class SampledCandidates(NamedTuple):
    """Candidate row indices per draw (true targets, then noise samples) and their log expected noise counts."""

    places: np.ndarray
    log_expected: np.ndarray


class Trainer:
    """Trains a copy of the parameters using NCE with unigram noise and row-wise AdaGrad.

    Updates are sparse, so the cost of a step is independent of the vocabulary size.
    Embeddings are copied only for units encountered during training.
    """

    def __init__(self, initial: Parameters, frequencies: np.ndarray, seed: list[int]):
        tables = {
            name: CopyOnWriteTable(table) if name in UNIT_TABLES else table.copy()
            for name, table in initial.tables.items()
        }
        self.parameters = replace(initial, tables=tables)
        self.n_examples = 0
        self._start = initial
        self._energy = {
            name: np.zeros(len(table), np.float32)
            for name, table in initial.tables.items()
        }
        self._random = np.random.default_rng(seed)
        self._unit_bounds = np.append(0, np.cumsum(frequencies))
        self._class_bounds = self._unit_bounds[initial.class_offsets]
        class_frequencies = np.diff(self._class_bounds)
        noise_probs = {
            "class_outputs": class_frequencies,
            "outputs": frequencies / class_frequencies[initial.classes],
        }
        self._log_expected = {
            name: np.log(NOISE_SAMPLES * p).astype(np.float32)
            for name, p in noise_probs.items()
        }

    def learn(self, examples: np.ndarray) -> None:
        """Train for one pass over rows from `build_trigrams`.

        Mini-batches start small for fast initial progress, then grow to stabilise convergence.
        """
        model = self.parameters
        group_indices = self._seat(model.classes[examples[:, 2]])
        grouped = examples.take(group_indices, axis=0)
        contexts = grouped[:, :, :2].reshape(len(group_indices), 2 * EXAMPLES_PER_GROUP)
        targets = grouped[:, :, 2]
        classes = model.classes[targets[:, 0]]
        # Singleton classes need no within-class prediction.
        is_multi_unit = np.diff(model.class_offsets)[classes] > 1
        steps, quantiles = self._plan(group_indices, is_multi_unit)
        units = np.hstack([targets, self._noise_units(classes, quantiles)])

        used_rows = {
            "inputs": contexts,
            "outputs": units,
            "positions": slice(None),
            "class_outputs": slice(None),
        }
        active = {
            name: ActiveRows(model.tables[name], self._energy[name], rows)
            for name, rows in used_rows.items()
        }
        contexts = active["inputs"].places.take(contexts)
        output_indices = active["outputs"].places.take(units)
        log_expected = self._log_expected["outputs"].take(units)
        for batch, noise in steps:
            multi_unit_groups = np.flatnonzero(is_multi_unit[batch])
            candidates = np.hstack([classes[batch].reshape(len(noise), -1), noise])
            class_samples = SampledCandidates(
                candidates, self._log_expected["class_outputs"].take(candidates)
            )
            unit_samples = SampledCandidates(
                output_indices[batch][multi_unit_groups],
                log_expected[batch][multi_unit_groups],
            )
            _train_step(
                active,
                contexts[batch].ravel(),
                np.flatnonzero(group_indices[batch] < 0),
                class_samples,
                multi_unit_groups,
                unit_samples,
            )
        for name, trained in active.items():
            model.tables[name][trained.rows], self._energy[name][trained.rows] = (
                trained.values,
                trained.energy,
            )

    def changes(
        self, block_size: int
    ) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """Yield (table name, start row, per-row squared gradients, deltas) for each updated block of rows.

        Deltas are included only for rows with positive squared gradients.
        """
        for name, accumulators in self._energy.items():
            table = self.parameters.tables[name]
            initial = self._start.tables[name]
            for start_row in range(0, len(accumulators), block_size):
                weights = accumulators[start_row : start_row + block_size]
                rows = start_row + np.flatnonzero(weights > 0)
                if len(rows):
                    yield name, start_row, weights, table.take(
                        rows, axis=0
                    ) - initial.take(rows, axis=0)

    def _seat(self, classes: np.ndarray) -> np.ndarray:
        """Shuffle example indices into same-class groups, one per row, padding each class's last group with -1."""
        shuffled = self._random.permutation(len(classes))
        counts = np.bincount(classes)
        offsets = lengths_to_offsets(
            -(-counts // EXAMPLES_PER_GROUP) * EXAMPLES_PER_GROUP
        )
        group_indices = np.full(offsets[-1], -1)
        group_indices[concat_ranges(offsets[:-1], counts)] = shuffled[
            _argsort_by_class(classes[shuffled])
        ]
        return self._random.permutation(group_indices.reshape(-1, EXAMPLES_PER_GROUP))

    def _plan(
        self, groups: np.ndarray, is_multi_unit: np.ndarray
    ) -> tuple[list[tuple[slice, np.ndarray]], np.ndarray]:
        """Return each mini-batch's group slice and noise classes, plus per-group quantiles for sampling noise units."""
        steps = []
        quantiles = np.zeros((len(groups), NOISE_SAMPLES))
        start = 0
        groups_per_draw = EXAMPLES_PER_DRAW // EXAMPLES_PER_GROUP
        while start < len(groups):
            n_draws = min(
                2 + self.n_examples // 16384,
                MAX_DRAWS_PER_STEP,
                max((len(groups) - start) // groups_per_draw, 1),
            )
            batch = slice(start, start + n_draws * groups_per_draw)
            steps.append(
                (
                    batch,
                    np.searchsorted(self._class_bounds[1:-1], self._quantiles(n_draws)),
                )
            )
            multi_unit_groups = start + np.flatnonzero(is_multi_unit[batch])
            quantiles[multi_unit_groups] = self._quantiles(len(multi_unit_groups))
            self.n_examples += int(np.count_nonzero(groups[batch] >= 0))
            start = batch.stop
        return steps, quantiles

    def _quantiles(self, n_draws: int) -> np.ndarray:
        """Return stratified samples from [0, 1) for each draw. Stratification reduces gradient variance."""
        return (
            np.arange(NOISE_SAMPLES) + self._random.random((n_draws, NOISE_SAMPLES))
        ) / NOISE_SAMPLES

    def _noise_units(self, classes: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
        """Map each class's row of `quantiles` to noise units, using the inverse CDF of their corpus frequencies."""
        # Sorting by class keeps consecutive searches within the same region of the CDF.
        order = _argsort_by_class(classes)
        units = np.empty(quantiles.shape, np.int64)
        classes = classes[:, None]
        offsets = self.parameters.class_offsets
        low = self._class_bounds[classes]
        high = self._class_bounds[classes + 1]
        units[order] = (
            np.searchsorted(self._unit_bounds, (low + (high - low) * quantiles)[order])
            - 1
        )
        return np.clip(units, offsets[classes], offsets[classes + 1] - 1)


def _train_step(
    active: dict[str, ActiveRows],
    contexts: np.ndarray,
    padding_indices: np.ndarray,
    class_samples: SampledCandidates,
    multi_unit_groups: np.ndarray,
    unit_samples: SampledCandidates,
) -> None:
    """Train on one mini-batch, ignoring padding. Only `multi_unit_groups` also get a within-class update."""
    inputs = active["inputs"]
    positions = active["positions"]
    embedded = inputs.values.take(contexts, axis=0).reshape(-1, len(positions.values))
    predicted = _project(embedded, positions.values)
    predicted[padding_indices] = 0
    by_group = predicted.reshape(-1, EXAMPLES_PER_GROUP, predicted.shape[1])
    d_predicted = _contrastive_update(active["class_outputs"], by_group, class_samples)
    if len(multi_unit_groups):
        d_predicted[multi_unit_groups] += _contrastive_update(
            active["outputs"], by_group[multi_unit_groups], unit_samples
        )

    d_predicted = d_predicted.reshape(predicted.shape)[:, :-1]
    d_predicted[padding_indices] = 0
    inputs.descend(
        *_sum_rows_by_index(
            contexts, (d_predicted @ positions.values.T).reshape(len(contexts), -1)
        )
    )
    positions.descend(positions.rows, embedded.T @ d_predicted)


def _contrastive_update(
    outputs: ActiveRows, predicted: np.ndarray, samples: SampledCandidates
) -> np.ndarray:
    """Apply an NCE update to `outputs` and return the gradient with respect to the predicted vectors.

    The vectors are split evenly across draws, and then across the targets within each draw.
    """
    (n_draws, n_candidates), width = samples.places.shape, predicted.shape[-1]
    by_draw = predicted.reshape(n_draws, -1, width)
    n_targets = n_candidates - NOISE_SAMPLES
    labels = np.eye(n_candidates, n_targets, dtype=np.float32).repeat(
        by_draw.shape[1] // n_targets, axis=1
    )
    loss_mask = labels.copy()
    loss_mask[n_targets:] = 1

    candidates = outputs.values.take(samples.places, axis=0)
    candidates[:, :, -1] -= samples.log_expected
    errors = sigmoid(candidates @ np.ascontiguousarray(by_draw.transpose(0, 2, 1)))
    errors *= loss_mask
    errors -= labels
    outputs.descend(
        *_sum_rows_by_index(
            samples.places.ravel(), (errors @ by_draw).reshape(-1, width)
        )
    )
    return (errors.transpose(0, 2, 1) @ candidates).reshape(predicted.shape)


@dataclass(frozen=True)
class Predictor:
    """Computes exact probabilities from trained parameters as a class softmax times a within-class softmax."""

    model: Parameters

    @classmethod
    def of(cls, model: Parameters) -> Predictor:
        return cls(model)

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each row from `build_trigrams`."""
        model = self.model
        result = np.zeros(len(examples))
        # Softmax denominators depend only on the context, so compute them once per distinct context.
        keys = examples[:, 0].astype(np.int64) << 32 | examples[:, 1]
        context_order = np.argsort(keys)
        is_new_context = _run_start_mask(keys[context_order])
        predicted, log_class_sums = self._predict(
            examples.take(context_order[is_new_context], axis=0)[:, :2]
        )
        context_ids = np.cumsum(is_new_context) - 1
        targets = examples[context_order, 2]

        classes = model.classes.take(targets)
        order = _argsort_by_class(classes)
        offsets = lengths_to_offsets(np.bincount(classes))
        for class_id in np.flatnonzero(np.diff(offsets)):
            rows = order[offsets[class_id] : offsets[class_id + 1]]
            class_contexts = context_ids[rows]
            vectors = predicted.take(class_contexts, axis=0)
            log_probs = (
                vectors @ model.tables["class_outputs"][class_id]
                - log_class_sums[class_contexts]
            )
            start, end = model.class_offsets[class_id : class_id + 2]
            if end - start > 1:
                outputs = model.tables["outputs"][start:end]
                is_first = _run_start_mask(class_contexts)
                log_probs -= _log_sum_exp(vectors.compress(is_first, axis=0), outputs)[
                    np.cumsum(is_first) - 1
                ]
                log_probs += np.einsum(
                    "ij,ij->i", vectors, outputs.take(targets[rows] - start, axis=0)
                )
            result[context_order[rows]] = log_probs
        # Clamp so that rounding errors cannot produce a probability above 1.
        return np.minimum(result, 0)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's predicted vector and its `_log_sum_exp` over the classes."""
        outputs = self.model.tables["class_outputs"]
        predicted = np.empty((len(contexts), outputs.shape[1]), np.float32)
        log_sums = np.empty(len(contexts))
        for start in range(0, len(contexts), CONTEXTS_PER_BATCH):
            rows = slice(start, start + CONTEXTS_PER_BATCH)
            predicted[rows] = self.model.predict(contexts[rows])[1]
            log_sums[rows] = _log_sum_exp(predicted[rows], outputs)
        return predicted, log_sums


def _project(embedded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Project context embeddings to predicted vectors, appending a 1 to each for the bias."""
    predicted = np.ones((len(embedded), positions.shape[1] + 1), np.float32)
    np.matmul(embedded, positions, out=predicted[:, :-1])
    return predicted


def _log_sum_exp(predicted: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Return the log of the softmax denominator over all `outputs` for each predicted vector."""
    sums = np.zeros(len(predicted), np.float32)
    ones = np.ones(len(outputs), np.float32)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        for start in range(0, len(predicted), VECTORS_PER_BATCH):
            columns = np.ascontiguousarray(
                predicted[start : start + VECTORS_PER_BATCH].T
            )
            batch_sums, step = (
                sums[start : start + VECTORS_PER_BATCH],
                SCORES_PER_BATCH // columns.shape[1],
            )
            for offset in range(0, len(outputs), step):
                scores = outputs[offset : offset + step] @ columns
                batch_sums += ones[: len(scores)] @ np.exp(scores, out=scores)
        log_sums = np.log(sums)
    for row in np.flatnonzero(~(np.abs(log_sums) < MAX_UNSHIFTED_LOGIT)):
        log_sums[row] = np.logaddexp.reduce(outputs @ predicted[row])
    return log_sums


def _argsort_by_class(classes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of class IDs, downcasting first because NumPy sorts narrow integers in linear time."""
    return np.argsort(
        classes.astype(np.min_scalar_type(classes.max(initial=0))), kind="stable"
    )


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _sum_rows_by_index(
    index: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group `rows` by `index` and return the distinct indices and the sum for each."""
    keys = np.sort(index.astype(np.int64) << 32 | np.arange(len(index)))
    sorted_index = keys >> 32
    order = keys & 0xFFFFFFFF
    is_first = _run_start_mask(sorted_index)
    run_starts = np.flatnonzero(is_first)
    duplicates = np.flatnonzero(~is_first)
    # Copy the first row for each index directly, so only duplicates need an element-wise scatter-add.
    sums = rows.take(order.take(run_starts), axis=0)
    width = rows.shape[1]
    flat_indices = (
        np.arange(sums.size)
        .reshape(-1, width)
        .take(duplicates - np.arange(1, len(duplicates) + 1), axis=0)
    )
    np.add.at(
        sums.ravel(),
        flat_indices.ravel(),
        rows.take(order.take(duplicates), axis=0).ravel(),
    )
    return sorted_index.take(run_starts), sums


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Overwrite rows of a contiguous table. Viewing each row as one record makes the copy several times faster."""
    row_dtype = np.dtype((np.void, table.shape[-1] * table.itemsize))
    table.view(row_dtype).put(
        rows, np.ascontiguousarray(values, table.dtype).view(row_dtype)
    )
