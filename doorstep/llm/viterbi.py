"""Vectorized Viterbi decoding for a batch of sequences."""

from __future__ import annotations

import numpy as np

from doorstep.llm.words import ranges


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path; ties go to the lower label.

    ``scores[label, token]`` holds the emission scores of concatenated sequences with the given
    ``lengths``. ``transitions[previous, current]`` is added between adjacent tokens. Tokens are
    packed by position, longest sequence first, so each step works on one slice without padding.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    offsets = np.cumsum(batch_sizes) - batch_sizes
    packed_indices = offsets[ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        ranks, lengths
    )
    token_indices = np.empty_like(packed_indices)
    token_indices[packed_indices] = np.arange(len(packed_indices))
    best_scores = scores.take(token_indices, axis=1)
    transitions = transitions.astype(best_scores.dtype)
    steps = list(zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()))

    expanded_transitions = transitions[:, :, np.newaxis]
    for prev, curr, count in steps:
        candidate_scores = (
            best_scores[:, np.newaxis, prev : prev + count] + expanded_transitions
        )
        best_scores[:, curr : curr + count] += np.maximum.reduce(candidate_scores)

    labels = np.zeros(len(packed_indices), np.int64)
    last_indices = packed_indices[np.cumsum(lengths)[lengths > 0] - 1]
    labels[last_indices] = best_scores[:, last_indices].argmax(axis=0)
    for prev, curr, count in reversed(steps):
        transition_scores = transitions.take(labels[curr : curr + count], axis=1)
        labels[prev : prev + count] = (
            best_scores[:, prev : prev + count] + transition_scores
        ).argmax(axis=0)
    return labels[packed_indices]
