"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A token's label depends on the adjacent label and on the features in its context window. Tokens
with identical features share a *token type*. A corpus has few types, so feature weights are summed
once per type, and scoring a token takes just one table lookup per context position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from doorstep.llm.viterbi import viterbi
from doorstep.llm.words import ranges

CONTEXT_RADIUS = 2
BATCH_SIZE = 32
LEARNING_RATE = 0.3
WEIGHT_DECAY = 1e-3


class Sequences(NamedTuple):
    """Flattened token type IDs (``sorts``), sequence ``lengths`` and per-type ``features``."""

    sorts: np.ndarray
    lengths: np.ndarray
    features: Sequence[Sequence[str]]

    def neighbourhoods(self) -> np.ndarray:
        """Return the type IDs in each token's context window, padded with a featureless type."""
        pad_offsets = np.repeat(
            np.arange(len(self.lengths)) * CONTEXT_RADIUS, self.lengths
        )
        starts = np.arange(len(self.sorts)) + pad_offsets
        padded = np.full(
            len(starts) + CONTEXT_RADIUS * (len(self.lengths) + 1), len(self.features)
        )
        padded[starts + CONTEXT_RADIUS] = self.sorts
        return np.array(
            [padded[offset:].take(starts) for offset in range(2 * CONTEXT_RADIUS + 1)]
        )


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[offset, feature, label]`` and ``transitions[previous, next]``.

    ``numbers`` maps features to IDs. ID 0 is reserved for unknown features and has zero weight.
    """

    numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return each token's label in the most likely (Viterbi) labelling of its sequence."""
        type_scores = self.weights[:, self.numbered(sequences)].sum(axis=2)
        scores = np.zeros((len(sequences.sorts), len(self.transitions)), np.float32)
        for table, type_ids in zip(type_scores, sequences.neighbourhoods()):
            scores += table.take(type_ids, axis=0)
        return viterbi(scores.T, sequences.lengths, self.transitions)

    def numbered(self, sequences: Sequences) -> np.ndarray:
        """Return the zero-padded feature IDs for each token type."""
        width = max(map(len, sequences.features), default=0)
        feature_ids = np.zeros((len(sequences.features) + 1, width), np.int64)
        for row, features in zip(feature_ids, sequences.features):
            row[: len(features)] = [
                self.numbers.get(feature, 0) for feature in features
            ]
        return feature_ids


def fit_crf(
    sequences: Sequences, labels: np.ndarray, num_labels: int, epochs: int = 6
) -> Crf:
    """Fit a CRF by maximum likelihood with AdaGrad, dropping features that occur only once."""
    feature_counts = Counter()
    for features, count in zip(
        sequences.features, np.bincount(sequences.sorts).tolist()
    ):
        feature_counts.update(dict.fromkeys(features, count))
    vocabulary = sorted(
        feature for feature, count in feature_counts.items() if count > 1
    )
    model = Crf(
        {feature: feature_id for feature_id, feature in enumerate(vocabulary, 1)},
        np.zeros((2 * CONTEXT_RADIUS + 1, len(vocabulary) + 1, num_labels), np.float32),
        np.zeros((num_labels, num_labels), np.float32),
    )
    feature_ids = model.numbered(sequences)
    contexts = sequences.neighbourhoods()
    starts = np.cumsum(sequences.lengths) - sequences.lengths
    parameters = [model.weights, model.transitions]
    accumulators = [np.full(parameter.shape, 1e-2) for parameter in parameters]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled = rng.permutation(np.flatnonzero(sequences.lengths))
        for batch_start in range(0, len(shuffled), BATCH_SIZE):
            batch = shuffled[batch_start : batch_start + BATCH_SIZE]
            lengths = sequences.lengths[batch]
            tokens = ranges(starts[batch], lengths)
            grads = _gradient(
                model, feature_ids[contexts[:, tokens]], labels[tokens], lengths
            )
            for parameter, grad, accumulator in zip(parameters, grads, accumulators):
                grad -= WEIGHT_DECAY * parameter
                accumulator += grad**2
                parameter += LEARNING_RATE * grad / np.sqrt(accumulator)
    return model


def _gradient(
    model: Crf, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients (observed minus expected counts) for ``features[offset, token]``."""
    num_offsets, num_features, num_labels = model.weights.shape
    rows = features + num_features * np.arange(num_offsets).reshape(-1, 1, 1)
    scores = (
        model.weights.reshape(-1, num_labels).take(rows, axis=0).sum(axis=0).sum(axis=1)
    )
    expected, expected_transitions = compute_marginals(
        scores, lengths, model.transitions
    )
    observed = np.eye(num_labels)[labels]
    non_final = np.setdiff1d(np.arange(len(labels)), np.cumsum(lengths) - 1)

    _, tokens, _ = active = np.nonzero(features)
    rows, errors = rows[active], (observed - expected).T
    grads = [
        np.bincount(rows, error[tokens], num_offsets * num_features) for error in errors
    ]
    weight_grad = np.array(grads, np.float64).T.reshape(model.weights.shape)
    return (
        weight_grad,
        observed[non_final].T @ observed[non_final + 1] - expected_transitions,
    )


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts using forward-backward."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    edge_potentials = np.exp(transitions, dtype=np.float64)
    starts = np.cumsum(lengths) - lengths
    steps = [
        starts[lengths > position] + position for position in range(1, lengths.max())
    ]
    forward = _shares(potentials)
    backward = np.ones_like(potentials)
    pair_sums = np.zeros_like(edge_potentials)
    for idx in steps:
        forward[idx] = _shares(forward[idx - 1] @ edge_potentials * potentials[idx])
    for idx in reversed(steps):
        message = _shares(backward[idx] * potentials[idx])
        backward[idx - 1] = message @ edge_potentials.T
        totals = (forward[idx - 1] * backward[idx - 1]).sum(axis=1, keepdims=True)
        pair_sums += (forward[idx - 1] / totals).T @ message
    return _shares(forward * backward), pair_sums * edge_potentials


def _shares(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
