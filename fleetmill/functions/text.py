"""String helpers for whitespace trimming, accent folding and code normalization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    btrim,
    call_function,
    expr,
    get,
    instr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    translate,
    upper,
)

# Unicode whitespace, as a character list and as a regex. By default, Spark's trim removes only ASCII spaces.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# No character beyond the first three Unicode planes has a decomposition.
_DECOMPOSABLE_CODE_POINTS = range(0x80, 0x30000)
# A Hangul syllable's code point encodes its leading consonant, one of 21 vowels and one of 28 endings (0 for none).
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_NO_ENDING = 0x11A7
_VOWELS, _ENDINGS = 21, 28


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the first capture group if the pattern matches the whole text, ignoring outer whitespace; else null."""
    return get(
        regexp_extract_all(
            text,
            lit(rf"\A{WHITESPACE_PATTERN}*+(?:{pattern}){WHITESPACE_PATTERN}*+\z"),
            1,
        ),
        0,
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return parallel strings of accented characters and their base characters, for use with ``F.translate``."""
    base_by_char = {}
    for char in map(chr, _DECOMPOSABLE_CODE_POINTS):
        if not unicodedata.is_normalized("NFD", char):
            base, *marks = unicodedata.normalize("NFD", char)
            if all(unicodedata.category(mark) == "Mn" for mark in marks):
                base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def fold_accents(text: Column) -> Column:
    """Remove accents, whether precomposed or written as combining marks: 'Caña' gives 'Cana'.

    Characters that decompose into multiple letters, such as Hangul syllables, are left composed.
    """
    return regexp_replace(translate(text, *_build_accent_mapping()), r"\p{Mn}", "")


@cache
def _build_compound_mapping() -> str:
    """Return a ``str_to_map`` string of NFD forms for non-Hangul characters that ``fold_accents`` leaves composed."""
    composed_chars = (
        char
        for char in map(chr, _DECOMPOSABLE_CODE_POINTS)
        if not unicodedata.is_normalized("NFD", char)
    )
    compound_chars = {
        char for char in composed_chars if ord(char) not in _HANGUL_SYLLABLES
    } - set(_build_accent_mapping()[0])
    return ",".join(
        f"{char}:{unicodedata.normalize('NFD', char)}"
        for char in sorted(compound_chars)
    )


def decompose_compound_letters(folded_text: Column) -> Column:
    """Decompose the compound characters left by ``fold_accents`` into their letters. Intended for short strings."""

    def build_char_sql(base_code_point: int, offset_sql: str) -> str:
        return f"decode(unhex(hex({base_code_point} + {offset_sql})), 'UTF-16BE')"

    # A SQL string needs one JVM call instead of about a hundred for every plan that computes a truck key.
    syllable_index = f"(ascii(c) - {_HANGUL_SYLLABLES.start})"
    decompose_sql = f"""c -> CASE
        WHEN ascii(c) < {_DECOMPOSABLE_CODE_POINTS.start} THEN c
        WHEN {syllable_index} BETWEEN 0 AND {len(_HANGUL_SYLLABLES) - 1} THEN concat_ws(
            '',
            {build_char_sql(_FIRST_LEAD, f"{syllable_index} div {_VOWELS * _ENDINGS}")},
            {build_char_sql(_FIRST_VOWEL, f"{syllable_index} div {_ENDINGS} % {_VOWELS}")},
            {build_char_sql(_NO_ENDING, f"if({syllable_index} % {_ENDINGS} > 0, {syllable_index} % {_ENDINGS}, null)")}
        )
        ELSE coalesce(try_element_at(str_to_map('{_build_compound_mapping()}'), c), c)
    END"""
    decomposed_chars = call_function(
        "transform", split(folded_text, ""), expr(decompose_sql)
    )
    return regexp_replace(array_join(decomposed_chars, ""), r"\p{Mn}", "")


def normalize_class(text: Column) -> Column:
    """Trim and uppercase, so ' pmm1 ' becomes 'PMM1'. Accents are preserved, and '' stays distinct from null."""
    return upper(strip(text))


def standard_code(text: Column) -> Column:
    """Normalize a fault, component, workshop or priority code. Blank values become null."""
    return null_if_empty(normalize_class(text))


def extract_longest_run(text: Column, char_class: str, min_length: int) -> Column:
    """Return the longest run of ``char_class`` (the first on ties), or null if it is shorter than ``min_length``.

    ``char_class`` is the body of a regex character class and must include '0'. Masking every matching character as
    '0' makes the longest run the lexicographic maximum. This avoids a lambda, which Spark would run without codegen.
    """
    masked_text = regexp_replace(text, f"[{char_class}]", "0")
    longest_run = array_max(
        regexp_extract_all(masked_text, lit(f"0{{{min_length},}}"), 0)
    )
    return regexp_extract(
        substr(text, instr(masked_text, longest_run)), f"[{char_class}]+", 0
    )
