"""End-to-end pipeline tests on a corpus with injected edge cases. The texts and the credential are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fleetmill.workspace import materialize_to_parquet
from tests.llm.corpora import generate_random_text, create_df_with_extra_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION, *CLEAN = (generate_random_text(random.Random(seed), 80) for seed in range(31))
LEAKED_SECRET = "0a1b2c3d" * 5
EDGE_CASE_TEXTS = {
    100: None,
    101: "",
    102: "12 345 !!",
    110: CLEAN[0].upper(),
    111: f"{CLEAN[1]} kalo",
    120: f"{generate_random_text(random.Random(50), 100)} {QUESTION}",
    130: f'{generate_random_text(random.Random(51), 40)} token = "{LEAKED_SECRET}" mi',
    140: f"{generate_random_text(random.Random(52), 30_000)} {QUESTION}",
}


def write_corpus(spark, corpus_dir, rows) -> str:
    create_df_with_extra_columns(spark, rows, SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline and return the input rows and each stage's output rows, keyed by stage name."""
    texts = [*enumerate(CLEAN), *EDGE_CASE_TEXTS.items()]
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 2}", len(text or ""))
        for doc_id, text in texts
    ]
    rows += [
        rows[5],
        (None, generate_random_text(random.Random(53), 30), None, None, None),
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


def test_each_filter_drops_only_expected_documents(after):
    ids_by_stage = [{row.doc_id for row in rows} for rows in after.values()]
    assert [
        input_ids - output_ids
        for input_ids, output_ids in zip(ids_by_stage, ids_by_stage[1:5])
    ] == [{100, 101, 102}, {110, 111}, {120}, set()]
    assert len(after["near_duplicates"]) == len(ids_by_stage[2])
    assert all(
        rows[0].__fields__ == after["input"][0].__fields__
        for rows in [*after.values()][:-1]
    )


def test_secret_scan_redacts_only_the_secret(after):
    changed_rows = {row[:4] for row in after["secret_scan"]} - {
        row[:4] for row in after["decontamination"]
    }
    assert changed_rows == {
        (130, EDGE_CASE_TEXTS[130].replace(LEAKED_SECRET, "[REDACTED]"), "xx", "s0")
    }
    assert all(row.n_chars == len(row.text) for row in after["secret_scan"])


def test_source_mixing_allocates_full_budget_to_retained_documents(after):
    retained_texts = {row.doc_id: row.text for row in after["secret_scan"]}
    assert all(
        retained_texts[row.doc_id] == row.text and 0 < row.position < 1
        for row in after["source_mixing"]
    )
    total_words = sum(len(text.split()) for text in retained_texts.values())
    assert sum(row.taken for row in after["source_mixing"]) == pytest.approx(
        total_words, abs=2
    )


def test_language_id_without_labels_keeps_texts_containing_letters(spark):
    docs = create_df_with_extra_columns(
        spark, [(1, "kalo", None, "s", 4), (2, "404", None, "s", 3)], SCHEMA
    )
    assert [
        row.doc_id for row in corpus_pipeline.language_id(spark, docs, "").collect()
    ] == [1]


def test_empty_corpus_returns_empty_sequence(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
