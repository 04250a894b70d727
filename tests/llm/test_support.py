"""Tests for the shared LLM support utilities, checked against brute-force references."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from fleetmill.llm.support.chains import SequenceBatch
from fleetmill.llm.support.chunks import lengths_to_offsets, split_batch
from fleetmill.llm.support.columns import bounded_sample, deterministic_random
from fleetmill.llm.support.components import connected_components
from fleetmill.llm.support.tokens import CodePointBuffer, RollingHasher, TokenizedWords
from fleetmill.workspace import scratch_tables
from tests.llm.corpora import tokenize

LENGTHS = np.array([3, 0, 5, 1, 5, 0, 2])


def score_all_paths(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple[int, ...], float]:
    paths = itertools.product(range(scores.shape[1]), repeat=len(scores))
    return {
        path: sum(scores[step, label] for step, label in enumerate(path))
        + sum(transitions[pair] for pair in itertools.pairwise(path))
        for path in paths
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(LENGTHS.sum(), 3))
    transitions = rng.normal(size=(3, 3))

    def decode_brute_force(transition_matrix: np.ndarray) -> list[int]:
        path_scores = (
            score_all_paths(emissions, transition_matrix)
            for emissions in np.split(scores, lengths_to_offsets(LENGTHS)[1:-1])
        )
        return [label for paths in path_scores for label in max(paths, key=paths.get)]

    assert SequenceBatch(LENGTHS).viterbi(
        scores, transitions
    ).tolist() == decode_brute_force(transitions)
    assert SequenceBatch(LENGTHS).viterbi_with_penalty(
        scores, 0.8
    ).tolist() == decode_brute_force(0.8 * (np.eye(3) - 1))


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(LENGTHS.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected_labels = np.zeros_like(scores)
    expected_transitions = np.zeros((3, 3))
    for start, length in zip(lengths_to_offsets(LENGTHS), LENGTHS):
        paths = score_all_paths(scores[start : start + length], transitions)
        for path, score in paths.items():
            probability = np.exp(score) / np.exp(list(paths.values())).sum()
            for step, label in enumerate(path):
                expected_labels[start + step, label] += probability
            for pair in itertools.pairwise(path):
                expected_transitions[pair] += probability
    actual_labels, actual_transitions = SequenceBatch(LENGTHS).marginals(
        scores, transitions
    )
    assert np.allclose(actual_labels, expected_labels) and np.allclose(
        actual_transitions, expected_transitions
    )


def test_tokenizer_splits_on_ascii_whitespace_only():
    texts = ["skipped", " A\tb\x0bÑ x\x1cy\r\n", "", "  ", "b\0 A"]
    words = TokenizedWords(pa.array(texts)[1:])
    actual = list(zip(words.rows, words.distinct.take(words.codes).to_pylist()))
    assert actual == [
        (row, word) for row, text in enumerate(texts[1:]) for word in tokenize(text)
    ]


def test_rolling_hash_is_position_independent():
    buffer = CodePointBuffer(["ab 😀c", "", "😀c ba ab"])
    starts, ends, rows = buffer.runs(buffer.points > 32)
    ab, emoji, emoji_repeat, ba, ab_repeat = RollingHasher(buffer.points)(starts, ends)
    assert rows.tolist() == [0, 0, 2, 2, 2]
    assert (ab, emoji) == (ab_repeat, emoji_repeat) and len({ab, emoji, ba}) == 3


def test_split_batch_bounds_chunk_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["a" * 5000, None, *["b" * 100] * 50]})
    chunks = list(split_batch(batch, chunk_bytes=1000))
    assert (
        pa.Table.from_batches(chunks)["text"].to_pylist() == batch["text"].to_pylist()
    )
    assert max(chunk.num_rows for chunk in chunks) <= 9


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    random_col = deterministic_random("id", seed=3)
    samples = [
        sorted(
            bounded_sample(
                spark.range(0, 5000, 1, num_partitions), 40, random_col
            ).collect()
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_connected_components_handles_long_paths_cycles_and_stars(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        (7, 7),
        (200, 200),
        (301, 302),
        (302, 303),
        (303, 301),
        (302, 301),
    ]
    edges += [(499, leaf) for leaf in range(400, 440)]
    with scratch_tables(spark) as materialize:
        roots = connected_components(
            spark.createDataFrame(edges, "a long, b long"), materialize
        ).collect()
    nodes_by_root = {0: range(1, 100), 301: (302, 303), 400: (*range(401, 440), 499)}
    assert sorted(roots) == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]
