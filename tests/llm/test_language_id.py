"""Tests for language identification, using synthetic languages and held-out sample documents."""

from __future__ import annotations

import random

import pytest

from fleetmill.llm import jobs
from fleetmill.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    generate_random_text,
    run_duckdb_query,
    create_df_with_extra_columns,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe"],
    "bb": ["sch", "tz", "ei", "ung", "ör"],
    "cc": ["да", "но", "ми", "ру", "ше"],
    "dd": ["कि", "ना", "मे", "रो"],
}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return generate_random_text(random.Random(seed), num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(1, 6)
    ]
    return train_language_model(
        create_df_with_extra_columns(
            spark,
            [*rows, (None, "aa"), (generate_text("bb", 900), None)],
            "text string, lang string",
        )
    )


def test_foreign_sentence_gets_a_span_but_single_word_does_not(spark, model):
    prefix = generate_text("aa", 30).upper()
    quoted = generate_text("bb", 8)
    suffix = f"{generate_text('aa', 9)} schtz {generate_text('aa', 9)}"
    text = f"😀 {prefix} «{quoted}» {suffix}."
    result = identify_languages(
        create_df_with_extra_columns(spark, [(1, text)]), model
    ).first()
    spans = [(text[start:end], lang) for start, end, lang in result.spans]
    assert spans == [(prefix, "aa"), (quoted, "bb"), (suffix, "aa")]
    letter_counts = [sum(map(str.isalpha, part)) for part in (prefix + suffix, text)]
    assert (result.lang_pred, result.score) == (
        "aa",
        pytest.approx(letter_counts[0] / letter_counts[1]),
    )


def test_unicode_script_determines_language_of_single_word(spark, model):
    texts = {
        1: f"{generate_text('aa', 20)}жэ {generate_text('aa', 20)}",
        2: generate_text("dd", 5),
        3: "ελληνικά",
    }
    rows_by_id = {
        row.doc_id: row
        for row in identify_languages(
            create_df_with_extra_columns(spark, texts.items()), model
        ).collect()
    }
    assert [span.lang for span in rows_by_id[1].spans] == ["aa", "cc", "aa"]
    assert rows_by_id[2].spans == [(0, len(texts[2]), "dd")]
    assert rows_by_id[3].lang_pred in SYLLABLES and rows_by_id[3].score < 0.4


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text('aa', 10_000)} {generate_text('bb', 30_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́"),
        (None, "kalo"),
        (4, "дано"),
        (4, "дано"),
        (5, long_text),
    ]
    actual = identify_languages(
        create_df_with_extra_columns(spark, [*rows, (6, "дано kalo")]), model
    ).collect()
    undetermined = [(doc_id, "und", 0.0, 0) for doc_id in (1, 2, 3)]
    assert_same_rows(
        (
            (row.doc_id, row.lang_pred, round(row.score, 1), len(row.spans))
            for row in actual
        ),
        [
            *undetermined,
            (None, "aa", 1.0, 1),
            *[(4, "cc", 1.0, 1)] * 2,
            (5, "bb", 0.8, 2),
            (6, "aa", 0.5, 2),
        ],
    )


def test_filters_out_texts_without_a_dominant_language(spark, model):
    docs = create_df_with_extra_columns(
        spark,
        [
            (1, generate_text("aa", 9)),
            (2, None),
            (3, "404"),
            (4, "kalomi " * 9 + "schtzei " * 8 + "даноми " * 9),
        ],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]


def test_empty_tables(spark, model):
    assert identify_languages(create_df_with_extra_columns(spark, []), model).isEmpty()
    untrained_model = train_language_model(
        create_df_with_extra_columns(spark, [], "text string, lang string")
    )
    assert identify_languages(
        create_df_with_extra_columns(spark, [(1, "kalo")]), untrained_model
    ).first() == (1, "und", 0.0, [])


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(run_duckdb_query("SELECT doc_id, lang FROM documents", sample_dir))
    predictions = jobs.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len(is_correct) > 150 and sum(is_correct) / len(is_correct) > 0.96
