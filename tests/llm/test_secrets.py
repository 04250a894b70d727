"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from fleetmill.llm import jobs
from fleetmill.llm.credentials.examples import generate_synthetic_examples
from fleetmill.llm.credentials.features import Tokens
from fleetmill.llm.credentials.scan import (
    redact_secrets,
    scan_secrets,
    train_on_corpus,
    train_on_labels,
)
from fleetmill.llm.support.chains import SequenceBatch
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    generate_random_text,
    run_duckdb_query,
    create_df_with_extra_columns,
)

HEX = "0a1b2c3d" * 4
ACCESS = "AKIA" + "MADEUP234567"
UNNAMED = "x7Kq2Lm9Zr4Tb8Vn1Cw5Hy3Jd6Fs0Ga2"
PROSE = [generate_random_text(random.Random(seed), 50) for seed in range(300)]
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def by_rules(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_on_corpus(
        create_df_with_extra_columns(spark, enumerate([*PROSE[:200], None, ""]))
    )


def test_tagger_recall_and_precision_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(PROSE[200:], 600, seed=1)
    predicted = set(
        tagger.secrets(
            Tokens(
                [example.text for example in examples],
                [example.path for example in examples],
            )
        )
    )
    expected = {(row, *example.secrets[-1]) for row, example in enumerate(examples)}
    overlaps_label = [
        any(
            start < label_end and label_start < end
            for label_start, label_end in examples[row].secrets
        )
        for row, start, end in predicted
    ]
    assert len(predicted & expected) > 0.93 * len(expected) and sum(
        overlaps_label
    ) > 0.98 * len(predicted)


def test_skipping_high_confidence_tokens_matches_full_viterbi(tagger):
    examples = generate_synthetic_examples(PROSE[200:], 600, seed=2)
    tokens = Tokens([example.text for example in examples], [None] * len(examples))
    scores = tagger.scores(tokens.features(), tokens.opens_text)
    assert (
        tagger.tag(tokens).tolist()
        == SequenceBatch(tokens.per_text).viterbi(scores, tagger.transitions).tolist()
    )


def test_pattern_matching_handles_length_boundaries_and_edge_cases(spark, tagger):
    texts = [
        None,
        "",
        "!!",
        HEX,
        HEX[1:],
        HEX.upper(),
        ACCESS,
        ACCESS[:-1],
        f"😀é Token = \"{HEX}\" and API_KEY':'{ACCESS}",
        "passwd=1234567",
        "passwd=12345678",
        "token=token = 12345678",
        "toKen=12345678",
        "secret\t=12345678",
        f"{' '.join(PROSE * 3)} {ACCESS}",
        "a" * 100_000,
    ]
    rows = [*enumerate(texts), (3, HEX), (None, ACCESS)]
    results = scan_secrets(create_df_with_extra_columns(spark, rows), tagger).collect()
    pattern_matches = [
        (
            row.doc_id,
            [tuple(secret) for secret in row.secrets if secret.kind != "tagged"],
        )
        for row in results
    ]
    assert_same_rows(
        pattern_matches, [(doc_id, by_rules(text)) for doc_id, text in rows]
    )


def test_redacts_secrets_missed_by_patterns_and_preserves_other_text(spark, tagger):
    benign_text = f"{PROSE[250]} +1 (555) 010-2030 10.0.0.1 550e8400-e29b-41d4-a716-446655440000 ana.7@mail2.example.com"
    expected_by_input = {
        f"kalo {UNNAMED} mira": "kalo [REDACTED] mira",
        f'pe token = "{HEX}" nu {ACCESS}': 'pe token = "[REDACTED]" nu [REDACTED]',
        '{"password": "kalomira", "user": "nu"}': '{"password": "[REDACTED]", "user": "nu"}',
        "lo postgres://admin:Zx81kkqp20Lm@db.example.com/shop": "lo postgres://admin:[REDACTED]@db.example.com/shop",
        benign_text: benign_text,
        "": "",
        None: None,
    }
    docs = create_df_with_extra_columns(spark, enumerate(expected_by_input))
    redacted_df = redact_secrets(docs, tagger)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        (row[:2] for row in redacted_df.collect()),
        enumerate(expected_by_input.values()),
    )


def test_redacted_sample_has_no_pattern_matches(spark, sample_dir, tagger):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    texts = [row.text for row in redact_secrets(docs, tagger).collect()]
    assert any("[REDACTED]" in text for text in texts) and not any(map(by_rules, texts))


def test_tagger_learns_file_path_features_from_labels(spark):
    rng = random.Random(4)
    pin_texts = [f"pin {rng.randrange(1000, 9999)} here" for _ in range(400)]
    secret_suffix = f" {UNNAMED}"
    rows = [(text, "conf/site.env", [(4, 8)]) for text in pin_texts[:200]]
    rows += [
        (text + secret_suffix, "notes.md", [(len(text) + 1, len(text + secret_suffix))])
        for text in pin_texts[200:]
    ]
    labelled_df = spark.createDataFrame(
        rows, "text string, path string, secrets array<struct<start:int,end:int>>"
    )
    files = [(1, "pin 4711 here", "a.env"), (2, "pin 4711 here", "a.md")]
    files = spark.createDataFrame(files, ["doc_id", "text", "path"])
    result_df = scan_secrets(files, train_on_labels(labelled_df), col("path"))
    assert dict(result_df.collect()) == {1: [("tagged", 4, 8)], 2: []}


def test_empty_corpus(spark):
    empty_df = create_df_with_extra_columns(spark, [])
    assert scan_secrets(empty_df, train_on_corpus(empty_df, sample_size=50)).isEmpty()


def test_sample_digests_match_reference_rules(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = by_rules(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in RULES)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    texts = dict(run_duckdb_query("SELECT doc_id, text FROM documents", sample_dir))
    actual = jobs.secret_spans(spark, sample_dir).collect()
    assert_same_rows(
        (row[:5] for row in actual), [build_expected_row(*doc) for doc in texts.items()]
    )
    for row in actual:
        assert {
            ":".join(map(str, span)) for span in by_rules(texts[row.doc_id])
        } <= set(row.spans.split(","))
    assert sum(row.n_tagged for row in actual) < 0.01 * len(actual)
