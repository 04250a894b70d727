"""The tree search against all inner products."""

from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pytest

from fleetmill.llm import jobs, neighbours
from fleetmill.llm.kmeans_tree import KMeansTree
from fleetmill.llm.neighbours import (
    build_index,
    calibrate_leaf_visits,
    find_nearest_neighbours,
    search_index,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import run_duckdb_query, create_df_with_extra_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list[float]], queries: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))

    def nearest(query: int) -> list[tuple[float, int]]:
        scores = (matrix * vectors[query]).sum(axis=1)
        return sorted(
            zip((-scores[ids != query]).tolist(), ids[ids != query].tolist())
        )[:k]

    return [
        (query, rank, other, -cost)
        for query in queries
        for rank, (cost, other) in enumerate(nearest(query), 1)
    ]


def compute_recall(found: list[tuple], exact: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in found} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def generate_clustered_vectors(count: int) -> np.ndarray:
    dice = np.random.default_rng(1)
    points = dice.normal(size=(40, 12))[
        dice.integers(40, size=count)
    ] + 0.2 * dice.normal(size=(count, 12))
    return points * dice.uniform(0.8, 1.25, size=(count, 1))


def test_the_traversal_reaches_every_leaf_once_and_copies_end_the_splitting():
    sample = np.vstack([generate_clustered_vectors(500), np.ones((200, 12))])
    tree = KMeansTree.fit(sample, leaf_size=10, branching=4, seed=0)
    assert sorted(tree.best_bin_first(sample[0])) == [
        node for node, below in enumerate(tree.children) if not below
    ]
    assert next(tree.best_bin_first(np.ones(12))) == tree.leaves_of(sample)[-1]


def test_calibration_reaches_the_recall_with_a_fraction_of_the_leaves(spark):
    vectors = dict(enumerate(generate_clustered_vectors(4000).tolist()))
    embeddings = create_df_with_extra_columns(spark, vectors.items(), SCHEMA)
    index = build_index(embeddings, sample_numbers=12 * 2000)
    queries = embeddings.where("vec_id % 10 = 0")
    visits = calibrate_leaf_visits(index, queries, k=10, recall=0.95, sample_size=100)
    assert index.leaf_sizes.sum() == len(vectors) and visits < 0.1 * np.count_nonzero(
        index.leaf_sizes
    )
    assert (
        compute_recall(
            search_index(index, queries, 10, visits).collect(),
            brute_force_knn(vectors, [*vectors][::10], 10),
        )
        > 0.93
    )


def test_a_crowded_leaf_is_split_over_blocks_and_ties_go_to_the_smaller_id(spark):
    vectors = dict(enumerate(generate_clustered_vectors(300).tolist()))
    vectors |= dict.fromkeys(range(0, 300, 3), [3.3] * 12)
    embeddings = create_df_with_extra_columns(spark, vectors.items(), SCHEMA)
    with patch.multiple(neighbours, BLOCK_ROWS=30, BATCH_QUERIES=8, SCORED_AT_ONCE=3):
        index = build_index(embeddings)
        found = search_index(
            index, embeddings.where("vec_id % 10 = 0"), 7, visits=1000
        ).collect()
    assert (
        max(size for _, size in index.vectors.groupBy("block").count().collect()) < 50
    )
    assert_same_rows(found, brute_force_knn(vectors, [*vectors][::10], 7))


def test_unusable_vectors_take_no_part_and_few_candidates_are_all_found(spark):
    usable = {1: [1.0, 0.0], 2: [-2.0, 1.0], 3: [0.5, 4.0]}
    odd = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1.0, 2.0, 3.0],
    ]
    embeddings = create_df_with_extra_columns(
        spark,
        [
            *usable.items(),
            (3, usable[3]),
            (None, [9.0, 9.0]),
            *enumerate(odd, start=10),
        ],
        SCHEMA,
    )
    assert_same_rows(
        find_nearest_neighbours(embeddings, embeddings).collect(),
        brute_force_knn(usable, [*usable], 20),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0] * 5000)]], ids=["empty", "one long vector"]
)
def test_nothing_to_find(spark, rows):
    embeddings = create_df_with_extra_columns(spark, rows, SCHEMA)
    assert find_nearest_neighbours(embeddings, embeddings).isEmpty()


def test_recall_on_the_sample(spark, sample_dir):
    vectors = dict(
        run_duckdb_query("SELECT vec_id, embedding FROM embeddings", sample_dir)
    )
    exact = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    found = jobs.similar_embeddings(spark, sample_dir).collect()
    assert len(found) == len(exact) and compute_recall(found, exact) >= 0.95
    assert all(
        row.score
        == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in found
    )
