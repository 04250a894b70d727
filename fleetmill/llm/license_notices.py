"""Extract candidate licence notices from text using only native Spark expressions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    call_function,
    concat,
    expr,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

# Matches a block comment or consecutive line comments.
_COMMENT_PATTERN = r"(?md)^[ \t]*+(?:/\*|<!--)(?s:.*?)(?:\*/|-->|\z)|(?:^[ \t]*+(?:#|//|--|;|%).*+\n?)++"
_COMMENT_OR_LINE_PATTERN = _COMMENT_PATTERN + "|^.++"
_COMMENT_OR_DOCSTRING_QUOTE_PATTERN = _COMMENT_PATTERN + "|\"{3}|'{3}"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\d]*\n"
_COPYRIGHT_HOLDER_PATTERN = r"copyright\W{1,3}(?:c\W{1,3})?\d{4}[^.\n]*"
_WORD_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
# A bare version string identifies no licence, even though it makes up half of some one-line notices.
_VERSION_ONLY_PATTERN = r"\A[\W_]*+version[\W\d_]*+\z"
# Upper-case sentinel that cannot occur in lower-cased text.
_BREAK_TOKEN = "BREAK"


def tokenize_license_text(text: Column) -> Column:
    """Split lower-cased text into words, ignoring the copyright holder."""
    normalized = replace(
        regexp_replace(text, _COPYRIGHT_HOLDER_PATTERN, " "),
        lit("licence"),
        lit("license"),
    )
    return regexp_extract_all(normalized, lit(_WORD_PATTERN), 0)


def build_bigrams(words: Column) -> Column:
    """Build bigrams from adjacent words, skipping pairs that contain a null."""
    return array_compact(
        transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))
    )


class NoticeFinder:
    """Finds candidate passages to score, given the IDF of each template term and a default for unknown terms."""

    def __init__(
        self, idf_by_term: Mapping[str, float], unknown_idf: float, threshold: float
    ) -> None:
        # Round IDFs up into a few buckets: Spark evaluates IN with a hash set, but a map lookup is a linear scan.
        buckets = defaultdict(list)
        for term, idf in idf_by_term.items():
            buckets[math.ceil(2 * idf) / 2].append(term)
        cases = " ".join(
            f"WHEN {_build_term_filter_sql(terms)} THEN {bucket**2}D"
            for bucket, terms in sorted(buckets.items())
        )
        unigrams = (term for term in idf_by_term if " " not in term)
        self._squared_rarity = expr(
            f"term -> CASE WHEN term IS NULL THEN 0D {cases} ELSE 0D END"
        )
        self._word_if_known = expr(
            f"term -> if({_build_term_filter_sql(unigrams)}, term, NULL)"
        )
        self._unknown_rarity = unknown_idf
        self._threshold = threshold

    def notices(self, text: Column) -> Column:
        """Return the distinct passages of lower-cased text that could reach the threshold for some template.

        Candidates are comments, non-comment lines, paragraphs, and the text between comments or docstring quotes.
        Consecutive lines or paragraphs with template-like wording also form a candidate, which separates a header
        of any length from the surrounding code or prose.
        """
        paragraphs = split(text, _PARAGRAPH_BREAK_PATTERN)

        def select_candidates(segments: Column) -> Column:
            template_like = transform(
                segments,
                lambda segment: when(segment["is_familiar"], segment["text"]).otherwise(
                    _BREAK_TOKEN
                ),
            )
            passages = concat(
                regexp_extract_all(text, lit(_COMMENT_OR_LINE_PATTERN), 0),
                paragraphs,
                split(text, _COMMENT_OR_DOCSTRING_QUOTE_PATTERN),
                split(array_join(template_like, "\n"), _BREAK_TOKEN),
            )
            rejected = F.filter(segments, lambda segment: ~segment["may_match"])["text"]
            return F.filter(
                array_except(passages, rejected),
                lambda passage: self._judged(passage)["may_match"]
                & ~passage.rlike(_VERSION_ONLY_PATTERN),
            )

        segments = concat(split(text, "\n"), array(lit(_BREAK_TOKEN)), paragraphs)
        return _evaluate_once(transform(segments, self._judged), select_candidates)

    def _judged(self, text: Column) -> Column:
        """Return a struct of ``text`` and its prefilter flags, ``may_match`` and ``is_familiar``.

        ``is_familiar`` is true when at least half of the text's bigrams occur in the templates.

        ``may_match`` uses an upper bound: the squared cosine similarity is at most the fraction of the text's squared
        weight that falls on template terms. That fraction is never underestimated, so there are no false negatives:
        ``(1 + ln n) ** 2 <= 4 / e * n`` for a term that occurs ``n`` times, and every distinct unknown word except
        the text's last word also starts a distinct unknown bigram.
        """

        def get_squared_idfs(terms: Column) -> Column:
            return call_function("transform", terms, self._squared_rarity)

        def build_result(
            words: Column, known_words: Column, bigram_weights: Column
        ) -> Column:
            known_weight = (
                4
                / math.e
                * aggregate(
                    concat(get_squared_idfs(known_words), bigram_weights),
                    lit(0.0),
                    lambda acc, x: acc + x,
                )
            )
            unknown_count = size(
                array_distinct(
                    F.filter(words, lambda _, i: get(known_words, i).isNull())
                )
            )
            unknown_weight = (
                greatest(2 * unknown_count - 1, lit(0)) * self._unknown_rarity**2
            )
            may_match = (
                known_weight * (1 - self._threshold**2 + 1e-6)
                > unknown_weight * self._threshold**2
            )
            is_half_known = (
                2 * size(array_remove(bigram_weights, 0.0)) >= size(words) - 1
            )
            is_familiar = when(
                size(words) == 1, get(known_words, 0).isNotNull()
            ).otherwise(is_half_known)
            return struct(
                text.alias("text"),
                may_match.alias("may_match"),
                is_familiar.alias("is_familiar"),
            )

        def evaluate_words(words: Column) -> Column:
            return _evaluate_once(
                call_function("transform", words, self._word_if_known),
                lambda known_words: _evaluate_once(
                    get_squared_idfs(build_bigrams(known_words)),
                    lambda bigram_weights: build_result(
                        words, known_words, bigram_weights
                    ),
                ),
            )

        return _evaluate_once(tokenize_license_text(text), evaluate_words)


def _build_term_filter_sql(terms: Iterable[str]) -> str:
    """Build a ``term IN (...)`` predicate. Terms hold only letters, digits, dots and spaces, so need no escaping."""
    return "term IN ('{}')".format("', '".join(sorted(terms)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), func)[0]
