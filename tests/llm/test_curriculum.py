"""Tests for curriculum planning: hand-computed targets, and ordering checked against each schedule's integral."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from fleetmill.llm import curriculum, jobs
from fleetmill.llm.curriculum import plan_curriculum
from tests.building import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SHUFFLE_JOIN_CONF,
    run_duckdb_query,
    create_df_with_extra_columns,
    tokenize,
)

SCHEMA = "doc_id long, source string, text string"
SCHEDULES = {"fading": [9.0, 1.0], "late": [0.0, 0.0, 4.0, 4.0], None: [3.0]}


def create_schedules_df(spark, weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    return create_df_with_extra_columns(
        spark,
        [
            (doc_id, rng.choice([*SCHEDULES]), "w " * rng.randint(1, 9))
            for doc_id in range(600)
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def planned(spark, docs):
    with patch.object(curriculum, "BLOCK_ROWS", 20), session_settings(
        spark, SHUFFLE_JOIN_CONF
    ):
        plan = plan_curriculum(docs, create_schedules_df(spark, SCHEDULES))
        return {
            row.source: row.target for row in plan.targets.collect()
        }, plan.sequence.collect()


def test_document_midpoint_matches_cumulative_source_demand(planned):
    targets, sequence = planned
    assert [row.position for row in sequence] == sorted(
        row.position for row in sequence
    )
    grid = np.linspace(0, 1, 30_001)
    words_taken = Counter()
    for row in sequence:
        weights = SCHEDULES[row.source]
        rates = np.interp(
            (grid[1:] + grid[:-1]) / 2, np.linspace(0, 1, len(weights)), weights
        )
        demand = np.append(0, np.cumsum(rates))
        expected_words = np.interp(row.position, grid, demand / demand[-1]) * int(
            targets[row.source] + 0.5
        )
        assert words_taken[row.source] + row.taken / 2 == pytest.approx(
            expected_words, abs=0.001
        )
        words_taken[row.source] += row.taken
    assert words_taken == {
        source: int(target + 0.5) for source, target in targets.items()
    }


def test_documents_repeat_only_after_source_epoch_completes(planned):
    fading_rows = [row for row in planned[1] if row.source == "fading"]
    assert [row.epoch for row in fading_rows] == sorted(
        row.epoch for row in fading_rows
    ) and fading_rows[-1].epoch == 1
    assert len({(row.doc_id, row.epoch) for row in fading_rows}) == len(fading_rows)
    assert all(row.taken == len(row.text.split()) for row in fading_rows[:-1])


def test_order_is_independent_of_partitioning(spark, docs, planned):
    assert (
        plan_curriculum(
            docs.repartition(3), create_schedules_df(spark, SCHEDULES)
        ).sequence.collect()
        == planned[1]
    )


def test_redistributes_source_shortfall_and_handles_edge_cases(spark):
    # Of the 1,000-word budget, a is capped at 30 of its 500. Then b is capped at 240 of its 388, and c and d split 730.
    sizes = [
        (1, "a", 10),
        (2, "b", 40),
        (2, "b", 40),
        (None, "c", 400),
        (4, "d", 500),
        (5, "d", 0),
        (6, "unknown", 10),
    ]
    rows = [
        *((doc_id, source, "w\t" * size) for doc_id, source, size in sizes),
        (7, "d", None),
        (8, "void", ""),
    ]
    weights = {
        "a": [5.0],
        "b": [2.0],
        "c": [-1.0, 2.0, None],
        "d": [2.0],
        "absent": [7.0],
        "void": [float("nan")],
    }
    docs = create_df_with_extra_columns(spark, rows, SCHEMA)
    plan = plan_curriculum(docs, create_schedules_df(spark, weights))
    assert_same_rows(
        plan.targets.select("source", "target").collect(),
        [
            ("a", 30.0),
            ("b", 240.0),
            ("c", 730 / 3),
            ("d", 1460 / 3),
            ("unknown", 0.0),
            ("void", 0.0),
        ],
    )
    assert plan.sequence.columns == [*docs.columns, "epoch", "taken"]
    assert_same_rows(
        plan.sequence.select("doc_id", "taken").collect(),
        [*[(1, 10)] * 3, *[(2, 40)] * 6, (None, 243), (4, 487)],
    )


@pytest.mark.parametrize("sizes", [[], [200_000]], ids=["empty", "one long text"])
def test_empty_and_single_document_corpora(spark, sizes):
    docs = create_df_with_extra_columns(
        spark, [(1, None, "w " * size) for size in sizes], SCHEMA
    )
    plan = plan_curriculum(docs, create_schedules_df(spark, SCHEDULES))
    assert plan.sequence.select("taken", "position").collect() == [
        (size, 0.5) for size in sizes
    ]


def test_sample_source_mix_follows_5_2_1_weights(spark, sample_dir):
    docs = run_duckdb_query("SELECT doc_id, source, text FROM documents", sample_dir)
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(tokenize(text))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = {
        source: sizes.total() * weight / sum(weights.values())
        for source, weight in weights.items()
    }

    rows_by_id = {
        row.doc_id: row for row in jobs.source_mix(spark, sample_dir).collect()
    }
    words_taken = Counter()
    for doc_id, source, text in docs:
        assert rows_by_id[doc_id][1:4] == (
            len(tokenize(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= rows_by_id[doc_id].taken <= 3 * len(tokenize(text))
        words_taken[source] += rows_by_id[doc_id].taken
    assert words_taken == pytest.approx(targets, abs=0.5)
