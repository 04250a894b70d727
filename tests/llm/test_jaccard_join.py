"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction
from unittest.mock import patch

import pytest

from fleetmill.llm import jaccard_join, jobs
from fleetmill.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_links,
)
from fleetmill.llm.reference_sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    generate_random_text,
    run_duckdb_query,
    create_df_with_extra_columns,
    tokenize,
)


def get_shingles(text: str | None, width: int) -> frozenset:
    words = tokenize(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def generate_near_duplicate_texts() -> dict[int, str | None]:
    """Generate clusters of texts of varying length by editing earlier texts, so many pairs are near the threshold."""
    rng = random.Random(5)
    texts: list[str | None] = [
        None,
        "",
        " \t",
        "one",
        "ONE ",
        "one two",
        "Ñ",
        "ñ",
        "a a a a a a",
        "a a a",
    ]
    for length in (2, 3, 4, 5, 6, 8, 11, 12, 20, 21, 40, 90, 400):
        variants = [generate_random_text(rng, length).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            edit_pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[edit_pos : edit_pos + rng.randint(0, 1)] = generate_random_text(
                rng, rng.randint(0, 1 + length // 30)
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [generate_random_text(rng, rng.randint(3, 9), ["x"]) for _ in range(60)]
    boilerplate = generate_random_text(rng, 60)
    texts += [
        f"{generate_random_text(rng, rng.randrange(8))} {boilerplate} {generate_random_text(rng, rng.randrange(8))}"
        for _ in range(50)
    ]
    long_text = generate_random_text(rng, 30_000)
    texts += [
        long_text,
        f"{long_text} {generate_random_text(rng, 900)}",
        f"{long_text[:60_000]} {generate_random_text(rng, 20_000)}",
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


TEXTS = generate_near_duplicate_texts()


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: float
) -> list[tuple[int, int, int, int]]:
    pairs = itertools.combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    overlaps = (
        (left, right, len(shingle_sets[left] & shingle_sets[right]))
        for left, right in pairs
    )
    candidates = (
        (
            left,
            right,
            overlap,
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap,
        )
        for left, right, overlap in overlaps
    )
    return [
        pair
        for pair in candidates
        if Fraction(pair[2], pair[3]) >= Fraction(str(threshold))
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(3, 0.9, 0), (5, 0.8, 17), (2, 0.5, 100)],
    ids=["heavy", "mixed", "light"],
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, width, threshold, boundary
):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in TEXTS.items()}
    canonical_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == shingles
            )
            if shingles
            else doc_id
        )
        for doc_id, shingles in shingle_sets.items()
    }
    with patch.object(jaccard_join, "LIST_TILE", 3):
        result = find_jaccard_links(
            create_df_with_extra_columns(spark, TEXTS.items()),
            width,
            threshold,
            boundary,
        )
    expected = brute_force_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, threshold
    )
    assert any(
        Fraction(overlap, union) == Fraction(str(threshold))
        for _, _, overlap, union in expected
    )
    assert_same_rows(result.pairs.collect(), expected)
    assert_same_rows(
        result.members.collect(),
        [
            (doc_id, len(shingle_sets[doc_id]), canonical_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_connected_components_include_transitive_matches(spark):
    shingle_sets = {doc_id: get_shingles(text, 3) for doc_id, text in TEXTS.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right, _, _ in brute_force_similar_pairs(shingle_sets, 0.9):
        components.update(
            dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
        )
    actual = find_jaccard_components(
        create_df_with_extra_columns(spark, TEXTS.items()), 3, 0.9
    ).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), 1)
            for doc_id in shingle_sets
        ],
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text, other_text = (
        generate_random_text(random.Random(seed), 60) for seed in (1, 2)
    )
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (2, "short"),
        (2, other_text),
        (3, other_text),
        (None, text),
        (7, None),
    ]
    docs = create_df_with_extra_columns(
        spark, [*rows, (8, ""), *((doc_id, text) for doc_id in range(100, 400))]
    )
    deduplicated_df = drop_near_duplicates(docs.select(*reversed(docs.columns)))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(5, text), (2, other_text), (None, text), (7, None), (8, "")],
    )


def test_empty_table_has_no_components(spark):
    assert find_jaccard_components(create_df_with_extra_columns(spark, [])).isEmpty()


def test_size_boundary_minimizes_total_cost(spark):
    costs = [(1, -5.0), (2, 1.0), (2, 1.0), (3, -4.0), (4, 3.0), (5, -2.0)]
    assert (
        choose_size_boundary(
            spark.createDataFrame(costs, "size int, subset_surcharge double")
        )
        == 3
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_components(create_df_with_extra_columns(spark, []), threshold=0)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_dir).collect(), expected)
