"""Tests for the FTRL learner against its update formulas, and for the toxicity classifier on synthetic insults."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from fleetmill.llm import jobs, toxicity
from fleetmill.llm.ftrl import FtrlLearner, FtrlSettings
from fleetmill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    generate_random_text,
    run_duckdb_query,
    create_df_with_extra_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_ftrl_matches_per_coordinate_update_rule():
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=1.5, l2=0.2, table_bits=8)
    rng = random.Random(1)
    learner = FtrlLearner(settings)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(feature: int) -> float:
        thresholded_z = math.copysign(max(abs(z[feature]) - settings.l1, 0), z[feature])
        return -thresholded_z / (
            (settings.beta + math.sqrt(n[feature])) / settings.alpha + settings.l2
        )

    for _ in range(200):
        features = [number << 56 for number in rng.sample(range(1, 40), 4)]
        label = int(min(features) < 4 << 56)
        learner.learn(np.array(features), np.ones(4, np.float32), label)
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, features)))) - label
        for feature in features:
            sigma = (
                math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature])
            ) / settings.alpha
            z[feature] += gradient - sigma * compute_weight(feature)
            n[feature] += gradient**2

    expected = {
        feature: compute_weight(feature) for feature in z if compute_weight(feature)
    }
    assert len(expected) < len(z)
    assert dict(zip(*learner.nonzero_weights())) == pytest.approx(expected, abs=1e-4)


def test_hash_collision_does_not_evict_or_inherit_nonzero_weight():
    learner = FtrlLearner(FtrlSettings(l1=0.1, table_bits=1))
    for feature, label in [(1, 1)] * 5 + [(2, 0)] * 5:
        learner.learn(np.array([feature]), np.ones(1, np.float32), label)
    features, weights = learner.nonzero_weights()
    assert features.tolist() == [1] and weights[0] > 1


@pytest.fixture(scope="module")
def model(spark):
    """Train on data where 'grelk' and 'you <word> snarf' are toxic. The latter is order-sensitive and needs skip-grams, not n-grams."""
    rng = random.Random(2)
    phrases = [
        ("grelk", 1),
        ("you {} snarf", 1),
        ("snarf {} you", 0),
        ("snarf {} you", 0),
        ("", 0),
    ]
    samples = [rng.choice(phrases) for _ in range(3000)]
    texts = [
        f"{generate_random_text(rng, 20)} {phrase.format(rng.random())} {generate_random_text(rng, 20)}"
        for phrase, _ in samples
    ]
    labels = [
        *enumerate(label for _, label in samples),
        (None, 1),
        (1, None),
        (2, 7),
        (9999, 1),
    ]
    docs_df = create_df_with_extra_columns(spark, [*enumerate(texts), (None, "x")])
    with patch.object(toxicity, "_SHARD_EXAMPLES", 1500):
        return train_toxicity_model(
            docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
        )


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    filler = generate_random_text(random.Random(7), 15)
    rows = [
        (1, f"{filler} GRELK!"),
        (2, f"{filler} you 0.5 snarf"),
        (3, f"snarf 0.5 you {filler}"),
        (4, filler),
    ]
    predictions_df = score_toxicity(
        create_df_with_extra_columns(spark, rows), model
    ).select("doc_id", "predicted")
    assert dict(predictions_df.collect()) == {1: 1, 2: 1, 3: 0, 4: 0}
    assert len(model.features) < 1000


def test_scores_null_empty_duplicate_and_long_documents(spark, model):
    long_text = "calm words " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "grelk"),
        (4, "grelk"),
        (4, "grelk"),
        (5, long_text),
    ]
    actual = score_toxicity(
        create_df_with_extra_columns(spark, [*rows, (6, f"{long_text} grelk")]), model
    ).collect()
    assert_same_rows(
        ((row.doc_id, row.predicted) for row in actual),
        [(1, 0), (2, 0), (3, 0), (None, 1), (4, 1), (4, 1), (5, 0), (6, 1)],
    )
    assert len({row.score for row in actual}) == 2


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, label):
    single_class_model = train_toxicity_model(
        create_df_with_extra_columns(spark, [(1, "kalo mi")]),
        spark.createDataFrame([(1, label)], LABEL_SCHEMA),
    )
    predictions_df = score_toxicity(
        create_df_with_extra_columns(spark, [(1, "kalo mi"), (2, "other"), (3, None)]),
        single_class_model,
    )
    assert {row.predicted for row in predictions_df.collect()} == {label}


def test_handles_empty_inputs(spark, model):
    assert score_toxicity(create_df_with_extra_columns(spark, []), model).isEmpty()
    untrained_model = train_toxicity_model(
        create_df_with_extra_columns(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(
        create_df_with_extra_columns(spark, [(1, "anything")]), untrained_model
    ).first() == (1, 0.5, 1)


def test_holdout_recall_and_false_positive_rate_on_sample_data(spark):
    # Use the largest sample, because the smaller ones hold out only a handful of toxic documents.
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = dict(
        run_duckdb_query("SELECT doc_id, toxic FROM labels", dataset_dir)
    )
    holdout_rows = [
        row
        for row in jobs.toxicity_scores(spark, dataset_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    clean_predictions, toxic_predictions = (
        [row.predicted for row in holdout_rows if true_labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.93 and np.mean(clean_predictions) <= 0.01
