"""Vectorized tokenization and hashing over flat arrays of words or code points, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmill.llm.support.chunks import lengths_to_offsets

# 2**64 divided by the golden ratio. It mixes bits well and is odd, so multiplication is invertible modulo 2**64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class TokenizedWords:
    """Dictionary-encoded tokens, split on ASCII whitespace with A-Z lowercased.

    ``distinct`` is the vocabulary. For each token, ``codes`` holds its vocabulary index and ``rows`` its text index.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.per_text = np.bincount(self.rows, minlength=len(texts))


class CodePointBuffer:
    """The code points of all texts, with a newline before and after each. ``offsets`` holds each text's start."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.offsets = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )

    def runs(
        self, char_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and text index of every run of characters with the same nonzero class."""
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        start_indices = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[start_indices]
        runs_per_text = np.diff(np.searchsorted(starts, self.offsets))
        return (
            starts,
            boundaries[start_indices + 1],
            np.repeat(np.arange(len(runs_per_text)), runs_per_text),
        )


class RollingHasher:
    """Polynomial rolling hash that uses prefix sums to hash any slice of an array in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = _powers(HASH_MULTIPLIER, len(values) + 1)
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._shifts = _powers(_MULTIPLIER_INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )


def all_unicode_characters() -> np.ndarray:
    """Return every Unicode character, indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_to_bucket(num_bits: int, namespace: int, *parts: np.ndarray) -> np.ndarray:
    """Hash a feature made of ``parts`` into one of ``2**num_bits`` buckets, seeded by its ``namespace``."""
    hashes = np.uint64(namespace + 1)
    for part in parts:
        hashes = (hashes + part.astype(np.uint64, copy=False)) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate like ``np.unique``, but several times faster on short per-text arrays."""
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    return np.cumprod(powers, out=powers)
