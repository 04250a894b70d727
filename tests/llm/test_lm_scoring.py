"""Tests for LM scoring: the lattice is checked against brute-force segmentation, the word model against raw counts."""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetmill.llm import jobs
from fleetmill.llm.lattice import Lattice, Vocabulary
from fleetmill.llm.lm_scoring import score_documents, train_lattice_model
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    generate_random_text,
    run_duckdb_query,
    create_df_with_extra_columns,
    tokenize,
)

PIECES = {
    " ": 0.1,
    " a": 0.15,
    "a": 0.2,
    "b": 0.1,
    "ab": 0.2,
    "aba": 0.05,
    "ba": 0.05,
    " abab": 0.04,
    "ñ": 0.01,
}
VOCABULARY = Vocabulary.of(PIECES, end_probability=0.1)


def probability(piece: bytes) -> float:
    base_prob = {text.encode(): prob for text, prob in PIECES.items()}.get(piece, 0)
    return (base_prob + 1e-7 * (len(piece) == 1)) / (1 + 256e-7)


def enumerate_segmentations(word_bytes: bytes) -> list[list[bytes]]:
    split_points = (
        end for end in range(1, len(word_bytes) + 1) if probability(word_bytes[:end])
    )
    return (
        [
            [word_bytes[:end], *rest]
            for end in split_points
            for rest in enumerate_segmentations(word_bytes[end:])
        ]
        if word_bytes
        else [[]]
    )


def compute_marginal_probability(word: str) -> float:
    return sum(
        math.prod(map(probability, pieces))
        for pieces in enumerate_segmentations(f" {word}".encode())
    )


def compute_expected_word_scores(
    docs: list[tuple], training_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), None]
    )
    total = counts.total()

    def score_tokens(doc_id: int, tokens: list) -> tuple:
        log_prob = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            total,
            log_prob,
        )

    return [score_tokens(doc_id, [*tokenize(text), None]) for doc_id, text in docs]


def test_forward_algorithm_sums_over_all_segmentations():
    words = ["abab", "a", "bababab", "ñ", "é?", "añb", "a\0b"]
    actual = Lattice(pa.array(words), VOCABULARY).log_likelihoods()
    assert actual == pytest.approx(
        [math.log(compute_marginal_probability(word)) for word in words]
    )


def test_expected_piece_counts_weight_segmentations_by_posterior():
    counts, expected = {"abab": 3, "ba": 1}, Counter()
    for word, count in counts.items():
        for pieces in enumerate_segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += (
                    count
                    * math.prod(map(probability, pieces))
                    / compute_marginal_probability(word)
                )
    actual = Lattice(pa.array(list(counts)), VOCABULARY).expected_uses(
        np.array([*counts.values()])
    )
    assert sorted(actual[actual > 0]) == pytest.approx(sorted(expected.values()))


def test_reading_unigram_model_file_preserves_scores(tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        """Serialize a piece in SentencePiece's protobuf format. Type 1 is normal, 2 is unknown and 3 is control."""
        text = piece.replace(" ", "▁").encode()
        fields = (
            b"\x0a"
            + bytes([len(text)])
            + text
            + b"\x15"
            + struct.pack("<f", score)
            + b"\x18"
            + bytes([piece_type])
        )
        return b"\x0a" + bytes([len(fields)]) + fields

    normal_pieces = (
        serialize_piece(piece, math.log(prob), 1) for piece, prob in PIECES.items()
    )
    (tmp_path / "unigram.model").write_bytes(
        b"".join(
            [
                serialize_piece("<unk>", 0, 2),
                serialize_piece("</s>", 0, 3),
                *normal_pieces,
            ]
        )
    )
    actual = Vocabulary.read(str(tmp_path / "unigram.model"))
    expected = Vocabulary.of(PIECES)
    assert actual.edges.tolist() == expected.edges.tolist()
    assert actual.scores == pytest.approx(expected.scores, abs=1e-6)


def test_very_long_word_does_not_underflow():
    actual = Lattice(pa.array(["b" * 20_000]), VOCABULARY).log_likelihoods()
    assert actual == pytest.approx(
        [math.log(probability(b" ")) + 20_000 * math.log(probability(b"b"))]
    )


@pytest.mark.parametrize("frequent_words", [0, 3, 1000])
def test_scores_are_exact_for_any_frequent_word_limit(spark, frequent_words):
    rng = random.Random(1)
    training_texts = [
        *(generate_random_text(rng, 30, "ab") for _ in range(9)),
        None,
        "",
        "Ñ ñ",
        "Ñ ñ",
        "b" * 70,
    ]
    docs = [
        *enumerate(training_texts),
        (0, training_texts[0]),
        (None, "AB\tnew b"),
        (99, "ab ba\n" * 20_000),
    ]
    model = train_lattice_model(
        create_df_with_extra_columns(spark, enumerate(training_texts)),
        VOCABULARY,
        passes=0,
    )
    actual = score_documents(
        create_df_with_extra_columns(spark, docs), model, frequent_words
    ).collect()

    def compute_lattice_score(text: str | None) -> float:
        word_scores = (
            count * math.log10(compute_marginal_probability(word))
            for word, count in Counter(tokenize(text)).items()
        )
        return sum(word_scores) + math.log10(0.1 / (1 + 256e-7))

    assert_same_rows(
        actual,
        [
            (*row, compute_lattice_score(text))
            for row, (_, text) in zip(
                compute_expected_word_scores(docs, training_texts), docs
            )
        ],
    )


def test_each_training_pass_increases_held_out_likelihood(spark):
    initial_vocabulary = Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    training_df = create_df_with_extra_columns(
        spark,
        [(seed, generate_random_text(random.Random(seed), 2000)) for seed in range(10)],
    )
    held_out = pa.array(generate_random_text(random.Random(99), 500).split())
    vocabularies = [
        initial_vocabulary,
        *(
            train_lattice_model(training_df, initial_vocabulary, passes).vocabulary
            for passes in (1, 2)
        ),
    ]
    baseline, after_one_pass, after_two_passes = (
        Lattice(held_out, vocabulary).log_likelihoods().sum()
        for vocabulary in vocabularies
    )
    assert baseline < after_one_pass < after_two_passes
    assert [
        np.exp(vocabulary.scores).sum() for vocabulary in vocabularies
    ] == pytest.approx([1, 1, 1])


def test_empty_tables(spark):
    model = train_lattice_model(create_df_with_extra_columns(spark, []), VOCABULARY)
    actual = score_documents(
        create_df_with_extra_columns(spark, [(1, "a")]), model
    ).collect()
    assert_same_rows(
        actual,
        [
            (
                1,
                2,
                0,
                0,
                0.0,
                math.log10(compute_marginal_probability("a") * 0.1 / (1 + 256e-7)),
            )
        ],
    )
    assert score_documents(create_df_with_extra_columns(spark, []), model).isEmpty()


def test_sample_is_scored_with_model_fit_on_training_split(spark, sample_dir):
    docs = run_duckdb_query("SELECT doc_id, text FROM documents", sample_dir)
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = jobs.lattice_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    expected = compute_expected_word_scores(
        docs, [text for doc_id, text in docs if doc_id not in held_out_ids]
    )
    assert_same_rows(((row.doc_id, *row[2:6]) for row in actual), expected)

    quality_labels = dict(
        run_duckdb_query("SELECT doc_id, quality FROM labels", sample_dir)
    )
    low_quality_scores, high_quality_scores = (
        [
            row.score / row.n_tokens
            for row in actual
            if quality_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(low_quality_scores) < np.mean(high_quality_scores) < 0
