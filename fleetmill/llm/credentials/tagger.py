"""A linear-chain conditional random field (CRF) that labels secrets with BIO (begin, inside, outside) tags."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from fleetmill.llm.credentials.examples import Example
from fleetmill.llm.credentials.features import FEATURE_BITS, Tokens
from fleetmill.llm.support.chains import SequenceBatch
from fleetmill.llm.support.chunks import lengths_to_offsets

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_BATCH_SIZE = 200
_MIN_TRAINING_STEPS = 100
_LEARNING_RATE = 0.3
# Early gradients are very large. Without decay they would permanently stall updates to transitions and common features.
_SQUARED_GRADIENT_DECAY = 0.7


@dataclass(frozen=True)
class SecretTagger:
    """A CRF with emission ``weights`` indexed by (hashed feature, tag) and ``transitions`` by (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 5) -> SecretTagger:
        """Train a tagger by maximizing the conditional likelihood of the examples' tags with mini-batch RMSprop."""
        tagger = cls(
            np.zeros((2**FEATURE_BITS, len(TAGS)), np.float32),
            np.zeros((len(TAGS), len(TAGS))),
        )
        tagger.transitions[OUTSIDE, INSIDE] = -np.inf
        weight_squared_grads = np.zeros_like(tagger.weights)
        transition_squared_grads = np.zeros_like(tagger.transitions)
        batches = [
            _TrainingBatch(examples[i : i + _BATCH_SIZE])
            for i in range(0, len(examples), _BATCH_SIZE)
        ]
        for batch in islice(
            cycle(batches), max(epochs * len(batches), _MIN_TRAINING_STEPS)
        ):
            weight_grads, transition_grads = batch.gradients(tagger)
            _apply_gradient_step(
                tagger.weights, weight_squared_grads, batch.slots, weight_grads
            )
            _apply_gradient_step(
                tagger.transitions,
                transition_squared_grads,
                np.array(TAGS),
                transition_grads,
            )
        return tagger

    def scores(
        self, features: Iterator[np.ndarray], is_first_token: np.ndarray
    ) -> np.ndarray:
        """Sum feature weights into emission scores per token and tag. A text's first token cannot be ``INSIDE``."""
        scores = sum(self.weights.take(slots, axis=0) for slots in features)
        scores[is_first_token, INSIDE] = -np.inf
        return scores

    def tag(self, tokens: Tokens) -> np.ndarray:
        """Return the most likely tag sequence for each text using Viterbi decoding.

        If a token's ``OUTSIDE`` margin exceeds what the adjacent transitions can offset, it is ``OUTSIDE`` on the
        best path, even if that forces the next token from ``INSIDE`` to ``BEGIN``. This holds for nearly all tokens,
        so only runs of ambiguous tokens are decoded, each padded with one unambiguous token on either side.
        """
        scores = self.scores(tokens.features(), tokens.opens_text)
        outside_margin = scores[:, OUTSIDE] - np.maximum(
            scores[:, BEGIN], scores[:, INSIDE]
        )
        next_token_penalty = np.roll(
            np.maximum(scores[:, INSIDE] - scores[:, BEGIN], 0), -1
        )
        is_ambiguous = (
            outside_margin
            <= 3 * np.ptp(self.transitions[np.isfinite(self.transitions)])
            + next_token_penalty
        )

        decode_indices = np.flatnonzero(
            is_ambiguous | np.roll(is_ambiguous, 1) | np.roll(is_ambiguous, -1)
        )
        scores = scores[decode_indices]
        scores[~is_ambiguous[decode_indices], BEGIN:] = -np.inf
        run_starts = np.flatnonzero(
            (np.diff(decode_indices, prepend=-2) > 1)
            | tokens.opens_text[decode_indices]
        )
        tags = np.full(len(is_ambiguous), OUTSIDE)
        tags[decode_indices] = SequenceBatch(
            np.diff(run_starts, append=len(decode_indices))
        ).viterbi(scores, self.transitions)
        return tags

    def secrets(self, tokens: Tokens) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, start offset and end offset of every tagged secret."""
        tags = self.tag(tokens)
        first_tokens = np.flatnonzero(tags == BEGIN)
        last_tokens = np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
        return zip(
            tokens.rows[first_tokens].tolist(),
            tokens.starts[first_tokens].tolist(),
            tokens.ends[last_tokens].tolist(),
        )


class _TrainingBatch:
    """A mini-batch whose features and ground-truth tags are computed once and reused across epochs."""

    def __init__(self, examples: Sequence[Example]) -> None:
        tokens = Tokens(
            [example.text for example in examples],
            [example.path for example in examples],
        )
        self._features = np.stack(list(tokens.features())).astype(np.int32)
        self.slots, inverse_indices = np.unique(
            self._features.ravel(), return_inverse=True
        )
        self._slot_numbers = inverse_indices.astype(np.int32)
        self._opens_text = tokens.opens_text
        self._chains = SequenceBatch(tokens.per_text)

        tags = _true_tags(examples, tokens)
        self._true_tags = np.eye(len(TAGS))[tags]
        self._true_transitions = np.zeros((len(TAGS), len(TAGS)))
        non_first_tokens = np.flatnonzero(~tokens.opens_text)
        np.add.at(
            self._true_transitions,
            (tags[non_first_tokens - 1], tags[non_first_tokens]),
            1,
        )

    def gradients(self, tagger: SecretTagger) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (observed minus expected counts) for the weights in ``slots`` and the transitions."""
        scores = tagger.scores(iter(self._features), self._opens_text)
        tag_marginals, expected_transitions = self._chains.marginals(
            scores, tagger.transitions
        )
        residuals = np.tile(self._true_tags - tag_marginals, (len(self._features), 1))
        weight_grads = np.stack(
            [np.bincount(self._slot_numbers, column) for column in residuals.T], axis=1
        )
        return weight_grads, self._true_transitions - expected_transitions


def _apply_gradient_step(
    parameters: np.ndarray,
    squared_grads: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
) -> None:
    squared_grads[rows] = _SQUARED_GRADIENT_DECAY * squared_grads[rows] + gradients**2
    parameters[rows] += _LEARNING_RATE * gradients / np.sqrt(1 + squared_grads[rows])


def _true_tags(examples: Sequence[Example], tokens: Tokens) -> np.ndarray:
    """Convert labelled spans to BIO tags. Any token overlapping a secret is tagged, and overlapping secrets merge."""
    tags = np.full(len(tokens.rows), OUTSIDE)
    for example, offset, count in zip(
        examples, lengths_to_offsets(tokens.per_text), tokens.per_text
    ):
        example_slice = slice(offset, offset + count)
        for start, end in example.secrets:
            secret_tokens = offset + np.flatnonzero(
                (tokens.starts[example_slice] < end)
                & (tokens.ends[example_slice] > start)
            )
            tags[secret_tokens[:1]] = np.maximum(tags[secret_tokens[:1]], BEGIN)
            tags[secret_tokens[1:]] = INSIDE
    return tags
