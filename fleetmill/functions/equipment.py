"""Normalize the different spellings of a truck code to a canonical join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, upper

from fleetmill.functions.text import (
    WHITESPACE_PATTERN,
    extract_full_match,
    fold_accents,
    extract_longest_run,
    decompose_compound_letters,
)

MIN_KEY_LENGTH = 3

# Fast path: an unaccented code with exactly one token long enough to be the key, such as 'tm_100021' or '100021.0'.
# This covers nearly all codes with a single regex match.
_SEPARATOR_PATTERN = r"[\t -/_\xa0]"
_SHORT_TOKEN_PATTERN = rf"\p{{Alnum}}{{0,{MIN_KEY_LENGTH - 1}}}+"
_LONG_TOKEN_PATTERN = rf"\p{{Alnum}}{{{MIN_KEY_LENGTH},}}+"
_SIMPLE_CODE_PATTERN = f"(?:{_SHORT_TOKEN_PATTERN}{_SEPARATOR_PATTERN})*+({_LONG_TOKEN_PATTERN})(?:{_SEPARATOR_PATTERN}{_SHORT_TOKEN_PATTERN})*+"

# Matches everything outside alphanumeric tokens. If the code has no tokens, matches only whitespace, '_' and '-'.
_IGNORED_CHARS_PATTERN = (
    rf"\A[^A-Z0-9]++(?!\z)|(?<=[A-Z0-9])[^A-Z0-9]++|[{WHITESPACE_PATTERN}_-]"
)


def equipment_key(code: Column) -> Column:
    """Return the canonical key for a truck code, ignoring case, accents and punctuation.

    Use the longest alphanumeric token if it has at least three characters ('TM-101' gives '101'). Otherwise fall
    back to all tokens concatenated ('t_12' gives 'T12'), then to the remaining symbols. A null code gives ''.
    """
    normalized_code = upper(fold_accents(code))
    return coalesce(
        upper(extract_full_match(code, _SIMPLE_CODE_PATTERN)),
        extract_longest_run(normalized_code, "A-Z0-9", MIN_KEY_LENGTH),
        decompose_compound_letters(
            regexp_replace(normalized_code, _IGNORED_CHARS_PATTERN, "")
        ),
        lit(""),
    )


def truck_number(code: Column) -> Column:
    """Extract the fleet number from a code: the longest run of at least three digits, keeping leading zeros."""
    return extract_longest_run(code, "0-9", MIN_KEY_LENGTH)


def numbered_key(code: Column, digits: int = 5) -> Column:
    """Use a long fleet number as the key ('Tractomula 100021' gives '100021'), falling back to ``equipment_key``."""
    return coalesce(extract_longest_run(code, "0-9", digits), equipment_key(code))


def has_equipment_key() -> Column:
    """Return true for rows with a non-empty ``equipo`` key."""
    return col("equipo") != ""
