"""Tests for winnowing-based decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit, sequence

from fleetmill.llm import jobs
from fleetmill.llm.decontamination import drop_contaminated, find_contamination, winnow
from fleetmill.llm.reference_sql import BENCHMARK_OVERLAP_SQL
from tests.building import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SHUFFLE_JOIN_CONF,
    generate_random_text,
    lowercase_ascii,
    run_duckdb_query,
    create_df_with_extra_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = " ".join(f"q{i}" for i in range(13))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    tokens = tokenize_alphanumeric(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        size = min(len(tokenize_alphanumeric(item_text)), 13)
        ngrams = {
            tuple(tokenize_alphanumeric(item_text)[i : i + size])
            for i in range(len(tokenize_alphanumeric(item_text)) - size + 1)
            if size
        }
        for start in range(len(tokens) - size + 1):
            if tuple(tokens[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


def collect_results(result_df) -> list[tuple]:
    def expand_spans(spans: list) -> list[int]:
        return [position for span in spans for position in range(*span)]

    return [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            expand_spans(row.spans),
            row.item_ids,
            row.contaminated,
        )
        for row in result_df.collect()
    ]


@pytest.mark.parametrize(
    "settings", [{}, SHUFFLE_JOIN_CONF], ids=["broadcast", "shuffled"]
)
def test_finds_all_benchmark_ngram_occurrences(spark, settings):
    rng = random.Random(3)
    items = [
        (length, generate_random_text(rng, length))
        for length in (1, 2, 3, 5, 7, 8, 12, 13, 14, 40)
    ]
    items += [
        (40, items[-1][1]),
        (41, items[-1][1]),
        (None, QUESTION),
        (50, None),
        (51, "?!"),
        (52, "la " * 20),
    ]
    items += [(53, "ÉCOLE Été")]

    def generate_text_with_excerpts(num_excerpts: int, filler_limit: int) -> str:
        parts = []
        for _ in range(num_excerpts):
            item_words = (rng.choice(items)[1] or "").split()
            start = rng.choice([0, 0, rng.randrange(len(item_words) + 1)])
            excerpt = rng.choice([" ", ", ", "\n-"]).join(
                item_words[start : start + rng.choice([12, 13, 14, 50])]
            )
            parts += [
                rng.choice([excerpt, excerpt.upper()]),
                generate_random_text(rng, rng.randrange(filler_limit)),
            ]
        return " ".join(parts)

    docs = [
        (doc_id, generate_text_with_excerpts(rng.randrange(4), 30))
        for doc_id in range(150)
    ]
    docs += [
        docs[5],
        (None, QUESTION),
        (200, None),
        (201, ""),
        (202, "école été"),
        (203, generate_text_with_excerpts(20, 3000)),
    ]
    with session_settings(spark, settings):
        actual = collect_results(
            find_contamination(
                create_df_with_extra_columns(spark, docs),
                spark.createDataFrame(items, ITEM_SCHEMA),
            )
        )
    assert_same_rows(actual, [brute_force_contamination(*doc, items) for doc in docs])


def test_drops_only_rows_with_at_least_five_percent_overlap(spark):
    at_threshold, below_threshold = (
        QUESTION + " x" * num_filler_words for num_filler_words in (247, 248)
    )
    clean_rows = [(1, "clean"), (2, below_threshold), (None, ""), (3, None)]
    docs = create_df_with_extra_columns(
        spark, [*clean_rows, (1, at_threshold), (1, at_threshold), (None, QUESTION)]
    )
    decontaminated_df = drop_contaminated(
        docs, spark.createDataFrame([(1, QUESTION)], ITEM_SCHEMA)
    )
    assert decontaminated_df.columns == docs.columns
    assert_same_rows((row[:2] for row in decontaminated_df.collect()), clean_rows)


def test_empty_tables(spark):
    empty_items_df, single_item_df = (
        spark.createDataFrame(rows, ITEM_SCHEMA) for rows in ([], [(1, QUESTION)])
    )
    assert collect_results(
        find_contamination(
            create_df_with_extra_columns(spark, [(1, QUESTION)]), empty_items_df
        )
    ) == [(1, 13, 0, [], [], False)]
    assert find_contamination(
        create_df_with_extra_columns(spark, []), single_item_df
    ).isEmpty()


def test_winnowing_keeps_about_a_quarter_of_the_hashes(spark):
    words_df = spark.range(1).select(
        sequence(lit(1), lit(4000)).cast("array<string>").alias("words")
    )
    assert 900 < len(set(winnow(words_df, 13).first().minima)) < 1100


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(BENCHMARK_OVERLAP_SQL, sample_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, sample_dir).collect(), expected)
