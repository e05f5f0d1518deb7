"""Tests for Viterbi and forward-backward against brute-force enumeration of label sequences."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from doorstep.llm.crf import Sequences, fit_crf, compute_marginals
from doorstep.llm.viterbi import viterbi


def score_label_sequences(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: sum(row[label] for row, label in zip(scores, path))
        + sum(transitions[pair] for pair in pairwise(path))
        for path in product(range(len(transitions)), repeat=len(scores))
    }


@pytest.mark.parametrize("lengths", [[3, 0, 6, 1, 6, 2, 0], [1], [0, 0]])
def test_viterbi_finds_the_best_path_of_each_sequence(lengths):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    scores_by_sequence = [
        score_label_sequences(emissions, transitions)
        for emissions in np.split(scores, np.cumsum(lengths)[:-1])
    ]
    expected = [
        label
        for path_scores in scores_by_sequence
        for label in max(path_scores, key=path_scores.get)
    ]
    assert viterbi(scores.T, np.array(lengths), transitions).tolist() == expected


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 1, 5])
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    token_marginals = np.zeros((10, 3))
    pair_marginals = np.zeros((3, 3))
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        path_scores = score_label_sequences(scores[start : start + length], transitions)
        log_partition = np.logaddexp.reduce(list(path_scores.values()))
        for path, score in path_scores.items():
            token_marginals[start + np.arange(length), path] += np.exp(
                score - log_partition
            )
            for pair in pairwise(path):
                pair_marginals[pair] += np.exp(score - log_partition)
    actual = compute_marginals(scores, lengths, transitions)
    assert np.allclose(actual[0], token_marginals) and np.allclose(
        actual[1], pair_marginals
    )


def test_transitions_propagate_labels_beyond_feature_window():
    """Only the first token's features identify the label of a sequence."""
    features = [["zero"], ["one"], ["filler"]]
    token_types = np.array([[0, 2, 2, 2, 2, 2, 2, 2], [1, 2, 2, 2, 2, 2, 2, 2]] * 200)
    sequences = Sequences(token_types.ravel(), np.full(400, 8), features)
    labels = np.repeat(token_types[:, 0], 8)
    assert fit_crf(sequences, labels, 2).decode(sequences).tolist() == labels.tolist()
