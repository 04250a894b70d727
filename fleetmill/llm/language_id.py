"""Identify the language of each span of a text, and the text's primary language.

A word is a run of letters in one script. The script restricts the candidates to the languages that use it, and a
naive Bayes model over character n-grams scores those candidates. Viterbi decoding then labels all words of the text
jointly, with a penalty for each language switch, so that a name or a word shared by two languages doesn't start a
new span but a quoted sentence does.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, struct

from fleetmill.llm.scripts import SCRIPT_COUNT, build_script_table
from fleetmill.llm.support.chains import SequenceBatch
from fleetmill.llm.support.chunks import (
    Columns,
    to_list_array,
    chunked_column,
    positions_within_segments,
    map_chunks,
    lengths_to_offsets,
)
from fleetmill.llm.support.columns import deterministic_random, sanitize_text
from fleetmill.llm.support.tokens import (
    CodePointBuffer,
    RollingHasher,
    hash_to_bucket,
    all_unicode_characters,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
# Each language adds half a megabyte to the model shipped to tasks.
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_NUM_FEATURES = 2**_FEATURE_BITS
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.05
# Weight of the all-language mean in each language's distribution, to smooth unseen n-grams.
_SMOOTHING_WEIGHT = 0.01
# Cap, in nats, on the evidence that a single word in a compatible script can contribute against a language.
_MAX_WORD_EVIDENCE = 5.0

_RESULT_SCHEMA = (
    "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Holds ``log_probabilities`` by hashed n-gram and language, and a ``candidates`` mask by script and language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates: np.ndarray


def train_language_model(
    labelled: DataFrame, sample_per_language: int = 5_000, seed: int = 0
) -> LanguageModel:
    """Train on n-gram counts from the full ``text`` of about ``sample_per_language`` rows per ``lang``.

    Rows with a null ``lang`` are ignored. If no rows remain, the model labels every text as undetermined.
    """
    labelled = labelled.select(sanitize_text(), col("lang").cast("string")).where(
        "lang is not null"
    )
    row_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    languages = tuple(row_counts)
    scripts = build_script_table()
    counts = np.zeros((_NUM_FEATURES + SCRIPT_COUNT, len(languages)))
    if not languages:
        return LanguageModel(
            languages, counts[:_NUM_FEATURES], counts[_NUM_FEATURES:] > 0
        )

    lang_index = array_position(lit(list(languages)), col("lang")).cast("int") - 1
    sample = labelled.where(
        deterministic_random("text", seed=seed)
        * get(lit([*row_counts.values()]), lang_index)
        < sample_per_language
    )
    indexed = sample.select("text", lang_index.alias("language"))
    chunk_counts = map_chunks(
        indexed,
        partial(_count_features, scripts),
        "feature long, language long, count double",
    )
    totals = (
        chunk_counts.groupBy("feature", "language")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [_NUM_FEATURES])
    )
    smoothed = (1 - _SMOOTHING_WEIGHT) * ngram_freqs + _SMOOTHING_WEIGHT * (
        ngram_freqs.mean(axis=1, keepdims=True) + 1 / _NUM_FEATURES
    )
    candidates = script_freqs >= _MIN_SCRIPT_SHARE
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, np.log(smoothed).astype(np.float32), candidates)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and ``spans`` (0-based code points, end exclusive).

    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by name. ``score`` is those
    spans' fraction of all letters times the probability that they are in that language. A null text or one with no
    letters gets ``und`` and a score of 0. For a script that no language uses, all languages are candidates. Each row
    is classified independently on its full text, so duplicate rows and null ids are preserved.
    """
    return docs.select(
        "doc_id", _language_prediction_column(model, switch_penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows with a primary language scoring at least ``min_score``, keeping all columns."""
    scored = docs.select(
        struct("*").alias("row"),
        _language_prediction_column(model, SWITCH_PENALTY).alias("found"),
    )
    is_confident = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return scored.where(is_confident).select("row.*")


class _TokenizedChunk:
    """The words of a chunk, dictionary-encoded. ``codes`` maps each occurrence to the index of its distinct word."""

    def __init__(self, texts: pa.Array, scripts: np.ndarray) -> None:
        self.characters = CodePointBuffer(pc.utf8_lower(texts).to_pylist())
        code_points = self.characters.points
        self.starts, self.ends, self.rows = self.characters.runs(
            scripts.take(code_points)
        )
        encoded = pa.array(
            RollingHasher(code_points)(self.starts, self.ends)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()

        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[self.codes] = np.arange(len(self.codes))
        self.lengths = self.ends[representatives] - self.starts[representatives]
        self.scripts = scripts[code_points[self.starts[representatives]]]
        self.word_features = hash_to_bucket(
            _FEATURE_BITS, 0, encoded.dictionary.to_numpy()
        )

        letters = code_points[
            np.repeat(self.starts[representatives], self.lengths)
            + positions_within_segments(self.lengths)
        ]
        self.first_letters = lengths_to_offsets(self.lengths)[:-1]
        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[self.first_letters] = next_letters[self.first_letters - 1] = 0
        ngrams = [
            (letters,),
            (prev_letters, letters),
            (prev_letters, letters, next_letters),
        ]
        self.letter_features = [
            hash_to_bucket(_FEATURE_BITS, len(ngram), *ngram) for ngram in ngrams
        ]


def _count_features(scripts: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    """Count n-gram and script occurrences per language. Script feature ids follow the n-gram ids."""
    parts = []
    for language in pc.unique(chunk["language"]).to_pylist():
        words = _TokenizedChunk(
            chunk["text"].filter(pc.equal(chunk["language"], language)), scripts
        )
        word_counts = np.bincount(words.codes)
        features = [
            words.word_features,
            _NUM_FEATURES + words.scripts.astype(np.int64),
            *words.letter_features,
        ]
        weights = [
            word_counts,
            word_counts,
            *[np.repeat(word_counts, words.lengths)] * len(words.letter_features),
        ]
        counts = np.bincount(np.concatenate(features), np.concatenate(weights))
        feature_ids = np.flatnonzero(counts)
        parts.append(
            (feature_ids, np.full(len(feature_ids), language), counts[feature_ids])
        )
    return dict(zip(("feature", "language", "count"), map(np.concatenate, zip(*parts))))


def _language_prediction_column(model: LanguageModel, switch_penalty: float) -> Column:
    predict = partial(
        _predict_chunk,
        model,
        switch_penalty,
        build_script_table(),
        np.char.isalpha(all_unicode_characters()),
    )
    return chunked_column(predict, _RESULT_SCHEMA, sanitize_text())


def _score_words(model: LanguageModel, words: _TokenizedChunk) -> np.ndarray:
    """Return log-likelihoods by word occurrence and language, relative to each word's best candidate."""
    letter_scores = sum(
        model.log_probabilities.take(features, axis=0)
        for features in words.letter_features
    )
    # Average across n-gram lengths, since they all cover the same letters.
    scores = np.add.reduceat(letter_scores, words.first_letters, axis=0) / len(
        words.letter_features
    )
    candidates = model.candidates[words.scripts]
    scores = np.where(
        candidates, scores + model.log_probabilities[words.word_features], -np.inf
    )
    relative_scores = np.maximum(
        scores - scores.max(axis=1, keepdims=True), -_MAX_WORD_EVIDENCE
    )
    return np.where(candidates, relative_scores, -np.inf).take(words.codes, axis=0)


def _predict_chunk(
    model: LanguageModel,
    switch_penalty: float,
    scripts: np.ndarray,
    is_letter: np.ndarray,
    chunk: pa.RecordBatch,
) -> Columns:
    num_rows = chunk.num_rows
    num_langs = len(model.languages)
    if not num_langs:
        return {
            "lang_pred": [UNDETERMINED] * num_rows,
            "score": np.zeros(num_rows),
            "spans": [[]] * num_rows,
        }
    words = _TokenizedChunk(chunk["text"], scripts)
    has_letter = np.logical_or.reduceat(
        is_letter.take(words.characters.points), words.characters.offsets[:-1]
    )
    scores = _score_words(model, words)
    labels = SequenceBatch(
        np.bincount(words.rows, minlength=num_rows)
    ).viterbi_with_penalty(scores, switch_penalty)

    letter_counts = np.bincount(
        words.rows * num_langs + labels, words.ends - words.starts, num_rows * num_langs
    ).reshape(num_rows, num_langs)
    primary_lang = letter_counts.argmax(axis=1)
    is_primary = labels == primary_lang[words.rows]
    log_likelihoods = np.stack(
        [
            np.bincount(words.rows[is_primary], column[is_primary], num_rows)
            for column in scores.T
        ],
        axis=1,
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(num_rows), primary_lang] / likelihoods.sum(
        axis=1
    )

    lang_names = np.array(model.languages, dtype=object)
    span_keys = words.rows * num_langs + labels
    first_words = np.flatnonzero(
        (np.diff(span_keys, prepend=-1) != 0) & has_letter[words.rows]
    )
    last_words = np.flatnonzero(
        (np.diff(span_keys, append=-1) != 0) & has_letter[words.rows]
    )
    span_bounds = [
        words.starts[first_words],
        words.ends[last_words],
    ] - words.characters.offsets[words.rows[first_words]]
    span_langs = pa.array(lang_names[labels[first_words]], pa.string())
    spans = pa.StructArray.from_arrays(
        [*span_bounds.astype(np.int32), span_langs], ["start", "end", "lang"]
    )
    return {
        "lang_pred": np.where(has_letter, lang_names[primary_lang], UNDETERMINED),
        "score": has_letter
        * confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        "spans": to_list_array(spans, words.rows[first_words], num_rows),
    }
