"""Regex-based secret detection."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    A match is valid if its ``value`` group has at least ``shortest`` characters. ``hint`` is a prefilter regex that
    must match every text containing a valid match.
    """

    kind: str
    expression: str
    shortest: int
    hint: str


# Matches assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        shortest=8,
        hint=r"(?i:passw|secret|token|api_?key)",
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", shortest=16, hint=r"AKIA"),
    SecretPattern("hex", r"(?P<value>[0-9a-f]+)", shortest=32, hint=r"[0-9a-f]{32}"),
)


def find_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield each pattern's leftmost non-overlapping matches as ``(kind, match)``, skipping values that are too short."""
    for pattern in SECRET_PATTERNS:
        for match in re.finditer(pattern.expression, text):
            if match.end("value") - match.start("value") >= pattern.shortest:
                yield pattern.kind, match


def prefilter_texts(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that may contain a match, using a single linear pass."""
    is_candidate = pc.match_substring_regex(
        texts, "|".join(pattern.hint for pattern in SECRET_PATTERNS)
    )
    return pc.indices_nonzero(is_candidate).to_numpy()
