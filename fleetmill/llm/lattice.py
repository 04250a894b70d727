"""Subword segmentation lattices, with forward-backward sums over all segmentations in log space."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fleetmill.llm.support.chunks import positions_within_segments, lengths_to_offsets

# SentencePiece encodes the space before a word as this character.
_WORD_BOUNDARY_MARKER = "▁"
_FALLBACK_PROBABILITY = 1e-7
# Zipf-Mandelbrot rank offset, which flattens the head of the distribution.
_RANK_OFFSET = 10
# When fitting scores to a corpus, the existing scores act as a prior worth this many observed pieces.
_PRIOR_PSEUDOCOUNT = 1_000


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored in a byte trie, with the natural log probability of each node.

    ``edges`` holds ``256 * parent + byte`` in sorted order, and the edge at index ``i`` leads to node ``i + 1``.
    A node that is only a prefix of longer pieces has zero probability. The root represents the end of a text.
    """

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(
        cls, probabilities: Mapping[str, float], end_probability: float = 1e-3
    ) -> Vocabulary:
        """Build a vocabulary from pieces that mark word starts with a space. Byte fallback makes any text encodable."""
        weights = defaultdict(
            float, {bytes([byte]): _FALLBACK_PROBABILITY for byte in range(256)}
        )
        for piece, probability in {**probabilities, "": end_probability}.items():
            weights[piece.encode()] += probability
        prefixes = {
            piece[:length] for piece in weights for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda part: (len(part), part))
            )
        }
        edges = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        )
        return cls(
            edges,
            _to_log_probabilities(np.array([weights[prefix] for prefix in nodes])),
        )

    @classmethod
    def read(cls, model_file: str) -> Vocabulary:
        """Load a vocabulary from a SentencePiece model. Unigram model scores are already log probabilities.

        A BPE model scores its pieces by rank instead, with single characters ranked last. Single- and multi-character
        pieces are therefore ranked separately, and both rankings are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = [
            model.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " ")
            for piece_id in piece_ids
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if np.any(scores != np.round(scores)):
            return cls.of(dict(zip(pieces, np.exp(scores))))
        is_single_char = np.array([len(piece) == 1 for piece in pieces])
        weights = 1 / (
            np.where(
                is_single_char, np.cumsum(is_single_char), np.cumsum(~is_single_char)
            )
            + _RANK_OFFSET
        )
        return cls.of(dict(zip(pieces, weights / weights.sum())))

    @property
    def end_score(self) -> float:
        return float(self.scores[0])

    def fitted(self, counts: np.ndarray) -> Vocabulary:
        """Return a copy with scores re-estimated from per-node ``counts``, using the current scores as a prior."""
        return replace(
            self,
            scores=_to_log_probabilities(
                counts + _PRIOR_PSEUDOCOUNT * np.exp(self.scores)
            ),
        )


class Lattice:
    """Segmentation lattice for a batch of words, with a state at each byte boundary and an arc per matching piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        lengths = pc.binary_length(words).to_numpy() + 1
        text_bytes = np.frombuffer(
            " ".join(["", *words.to_numpy(zero_copy_only=False)]).encode(), np.uint8
        )
        positions = positions_within_segments(lengths)
        starts, sizes, nodes = _find_matching_pieces(
            text_bytes, np.repeat(lengths, lengths) - positions, vocabulary
        )

        # Group arcs by their start position within the word, so each step advances all words by one byte.
        order = np.argsort(positions[starts], kind="stable")
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(
                lengths_to_offsets(np.bincount(positions[starts])).tolist()
            )
        ]
        self._words = np.repeat(np.arange(len(words)), lengths)[starts[order]]
        self._tails = starts[order] + self._words
        self._heads = self._tails + sizes[order]
        self._nodes = nodes[order]
        self._scores = vocabulary.scores[self._nodes]
        self._points = lengths_to_offsets(lengths + 1)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward()[self._points[1:] - 1]

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, indexed by trie node, given ``counts`` occurrences of each word."""
        forward = self._forward()
        backward = np.full(self._points[-1], -np.inf)
        backward[self._points[1:] - 1] = 0
        for arcs in reversed(self._steps):
            np.logaddexp.at(
                backward,
                self._tails[arcs],
                backward[self._heads[arcs]] + self._scores[arcs],
            )
        word_log_likelihoods = backward[self._points[:-1]][self._words]
        posteriors = np.exp(
            forward[self._tails]
            + self._scores
            + backward[self._heads]
            - word_log_likelihoods
        )
        return np.bincount(self._nodes, posteriors * counts[self._words])

    def _forward(self) -> np.ndarray:
        forward = np.full(self._points[-1], -np.inf)
        forward[self._points[:-1]] = 0
        for arcs in self._steps:
            np.logaddexp.at(
                forward,
                self._heads[arcs],
                forward[self._tails[arcs]] + self._scores[arcs],
            )
        return forward


def _find_matching_pieces(
    text_bytes: np.ndarray, remaining_bytes: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return the start, size and node of every matching piece, traversing the trie from all positions at once."""
    starts = np.arange(len(text_bytes))
    nodes = np.zeros(len(text_bytes), np.int64)
    matches, size = [(starts[:0],) * 3], 0
    while len(starts):
        edge_keys = 256 * nodes + text_bytes[starts + size]
        edge_indices = np.searchsorted(vocabulary.edges, edge_keys)
        has_edge = vocabulary.edges.take(edge_indices, mode="clip") == edge_keys
        starts = starts[has_edge]
        nodes = edge_indices[has_edge] + 1
        size = size + 1
        is_piece = np.isfinite(vocabulary.scores[nodes])
        matches.append(
            (
                starts[is_piece],
                np.full(np.count_nonzero(is_piece), size),
                nodes[is_piece],
            )
        )
        can_extend = remaining_bytes[starts] > size
        starts = starts[can_extend]
        nodes = nodes[can_extend]
    return [np.concatenate(part) for part in zip(*matches)]


def _to_log_probabilities(weights: np.ndarray) -> np.ndarray:
    return np.log(
        weights / weights.sum(), where=weights > 0, out=np.full(len(weights), -np.inf)
    )
