"""Vectorized Viterbi and forward-backward algorithms over batches of label sequences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from fleetmill.llm.support.chunks import positions_within_segments, lengths_to_offsets


class SequenceBatch:
    """A batch of variable-length sequences, concatenated in all input and output arrays.

    Items are packed internally in time-major order, longest sequence first, so one slice advances all sequences.
    ``scores`` has a row per item and a column per label. ``transitions[a, b]`` scores label b after label a.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self._slots = step_offsets[positions_within_segments(lengths)] + np.repeat(
            ranks, lengths
        )
        boundaries = step_offsets.tolist()
        self._steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                boundaries, boundaries[1:], boundaries[2:]
            )
        ]

    def viterbi(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the labels on each sequence's highest-scoring path. Ties resolve to the lower label."""
        return self._best_paths(
            scores,
            transitions,
            lambda path_scores: (path_scores[:, :, None] + transitions).max(axis=1),
        )

    def viterbi_with_penalty(self, scores: np.ndarray, penalty: float) -> np.ndarray:
        """Run ``viterbi`` with a constant penalty per label change, in time linear in the number of labels."""
        transitions = penalty * (np.eye(scores.shape[1]) - 1)
        return self._best_paths(
            scores,
            transitions,
            lambda path_scores: np.maximum(
                path_scores, path_scores.max(axis=1, keepdims=True) - penalty
            ),
        )

    def marginals(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-item label probabilities and expected transition counts, using forward-backward."""
        emissions = np.exp(self._by_step(scores - scores.max(axis=1, keepdims=True)))
        transition_weights = np.exp(transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        expected_counts = np.zeros_like(transition_weights)
        for prev, curr in self._steps:
            forward[curr] = _normalize_rows(
                (forward[prev] @ transition_weights) * emissions[curr]
            )
        for prev, curr in reversed(self._steps):
            weighted_backward = backward[curr] * emissions[curr]
            prev_backward = weighted_backward @ transition_weights.T
            normalizer = (forward[prev] * prev_backward).sum(axis=1, keepdims=True)
            expected_counts += transition_weights * (
                (forward[prev] / normalizer).T @ weighted_backward
            )
            backward[prev] = _normalize_rows(prev_backward)
        return _normalize_rows(forward * backward)[self._slots], expected_counts

    def _best_paths(
        self,
        scores: np.ndarray,
        transitions: np.ndarray,
        step_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        path_scores = self._by_step(scores)
        for prev, curr in self._steps:
            path_scores[curr] += step_fn(path_scores[prev])
        labels = path_scores.argmax(axis=1)
        incoming_transitions = transitions.T.copy()
        for prev, curr in reversed(self._steps):
            labels[prev] = (
                path_scores[prev] + incoming_transitions.take(labels[curr], axis=0)
            ).argmax(axis=1)
        return labels[self._slots]

    def _by_step(self, scores: np.ndarray) -> np.ndarray:
        packed_scores = np.empty(scores.shape)
        packed_scores[self._slots] = scores
        return packed_scores


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
