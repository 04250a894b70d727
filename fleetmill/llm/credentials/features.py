"""Tokenization and hashed features for the secret tagger: token shape, neighbouring tokens and file metadata."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator, Sequence
from posixpath import basename

import numpy as np

from fleetmill.llm.support.tokens import CodePointBuffer, RollingHasher, hash_to_bucket

FEATURE_BITS = 20

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_NOT_ASCII = 16
_JOINER = 32
_CHAR_CLASS_MASK = _LOWER | _UPPER | _DIGIT
_TOKEN_FLAGS_MASK = _JOINER - 1
# Maps a length or count to its bucket index. The listed values are inclusive upper bounds.
_LENGTH_BUCKETS = np.searchsorted(
    [0, 1, 2, 3, 5, 7, 11, 15, 19, 23, 31, 47], np.arange(49)
)


def _build_char_flags() -> np.ndarray:
    """Build a lookup table of bit flags indexed by ASCII code, with a final entry for all non-ASCII characters."""
    flags = np.zeros(129, np.uint8)
    chars_by_flag = {
        _LOWER: string.ascii_lowercase,
        _UPPER: string.ascii_uppercase,
        _DIGIT: string.digits,
        _NOT_HEX: set(string.ascii_letters) - set(string.hexdigits),
        _JOINER: "+/_-",
    }
    for flag, chars in chars_by_flag.items():
        flags[[ord(char) for char in chars]] |= flag
    flags[128] = _NOT_ASCII
    return flags


_CHAR_FLAGS = _build_char_flags()


class Tokens:
    """Alphanumeric tokens of a batch of texts, with their text indices (``rows``) and offsets (``starts``, ``ends``)."""

    def __init__(self, texts: Sequence[str], paths: Sequence[str | None]) -> None:
        self._characters = CodePointBuffer(texts)
        self._traits = _CHAR_FLAGS.take(self._characters.points, mode="clip")
        self._starts, self._ends, self.rows = self._characters.runs(
            self._traits & _TOKEN_FLAGS_MASK > 0
        )
        self._paths = paths
        self.per_text = np.bincount(self.rows, minlength=len(texts))
        self.opens_text = np.diff(self.rows, prepend=-1) > 0
        self.starts = self._starts - self._characters.offsets[self.rows]
        self.ends = self.starts + (self._ends - self._starts)

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array per feature template, holding the hashed feature index of every token."""
        code_points = self._characters.points
        flags = self._traits
        starts = self._starts
        ends = self._ends
        is_last_token = np.roll(self.opens_text, -1)

        def lag(values: np.ndarray, default: np.ndarray | int = 0) -> np.ndarray:
            return np.where(self.opens_text, default, np.roll(values, 1))

        def lead(values: np.ndarray, default: np.ndarray | int = 0) -> np.ndarray:
            return np.where(is_last_token, default, np.roll(values, -1))

        hasher = RollingHasher(
            np.where(flags & _UPPER, code_points | 0x20, code_points)
        )
        word = hasher(starts, ends)
        prefix = hasher(starts, np.minimum(starts + 3, ends))
        gap_before = hasher(
            np.maximum(lag(ends, starts - self.starts - 1), starts - 3), starts
        )
        text_ends = self._characters.offsets[self.rows + 1]
        gap_after = hasher(ends, np.minimum(lead(starts, text_ends), ends + 3))

        char_class = flags & _CHAR_CLASS_MASK
        class_changes = np.cumsum(
            (char_class != np.roll(char_class, 1))
            & (char_class > 0)
            & (np.roll(char_class, 1) > 0),
            dtype=np.int32,
        )
        token_flags, shape = _compute_shape_features(
            flags & _TOKEN_FLAGS_MASK, class_changes, starts, ends
        )
        # Keys often contain dashes or slashes, so each token also gets features of the compound token it belongs to.
        compound_starts, compound_ends, _ = self._characters.runs(flags > 0)
        compound_index = np.searchsorted(compound_starts, starts, side="right") - 1
        compound_shape = _compute_shape_features(
            flags, class_changes, compound_starts, compound_ends
        )[1][compound_index]
        is_compound_start = np.diff(compound_index, prepend=-1) > 0
        prev_word = lag(word)
        word_before_compound = prev_word[is_compound_start][
            np.cumsum(is_compound_start) - 1
        ]

        file_type, is_prose = (
            file_feature[self.rows] for file_feature in self._file_traits()
        )
        templates = (
            (token_flags,),
            (shape,),
            (compound_shape,),
            (compound_shape, is_compound_start),
            (word, gap_after),
            (prefix, shape),
            (gap_before,),
            (gap_before, token_flags),
            (gap_after, token_flags),
            (prev_word, gap_before),
            (lag(prev_word), prev_word),
            (word_before_compound, is_compound_start),
            (lead(word), gap_after),
            (lag(shape), gap_before),
            (lead(shape), gap_after),
            (file_type, token_flags),
            (is_prose, token_flags),
        )
        return (
            hash_to_bucket(FEATURE_BITS, template_id, *parts)
            for template_id, parts in enumerate(templates)
        )

    def _file_traits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each file's extension hash and whether it looks like prose (mostly words) or code (many symbols)."""
        extensions = [
            basename(path or "").rpartition(".")[2].lower() for path in self._paths
        ]
        token_char_counts = np.bincount(
            self.rows, self._ends - self._starts, len(extensions)
        )
        is_prose = token_char_counts > 0.75 * np.diff(self._characters.offsets)
        return (
            np.array(
                [zlib.crc32(extension.encode()) for extension in extensions], np.uint64
            ),
            is_prose,
        )


def _compute_shape_features(
    flags: np.ndarray, class_changes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's character flags, and a shape code packing them with its bucketed length and class changes."""
    span_flags = np.bitwise_or.reduceat(flags, starts).astype(np.int64)
    length_bucket, change_bucket = (
        _LENGTH_BUCKETS.take(count, mode="clip")
        for count in (ends - starts, class_changes[ends - 1] - class_changes[starts])
    )
    return span_flags.view(np.uint64), (
        span_flags << 8 | length_bucket << 4 | change_bucket
    ).view(np.uint64)
