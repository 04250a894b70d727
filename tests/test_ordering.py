"""Tests for range-partitioned scans and the operators built on them, checked against brute-force results."""

from __future__ import annotations

import random
import re
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, count, every, expr, lit, spark_partition_id

from fleetmill.operators.hierarchy import resolve_roots
from fleetmill.operators.intervals import merge_intervals
from fleetmill.operators.ordering import (
    SortedGroups,
    first_after,
    last_before,
    max_before,
    add_row_numbers,
    sum_after,
    sum_before,
)
from fleetmill.operators.quantiles import exact_median
from fleetmill.workspace import materialize
from tests.comparing import assert_same_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("many_slices")

KEYS = ["hot"] * 8 + [None] * 4 + ["a", "b", "z"]


def test_scans_across_partitions(spark):
    rng = random.Random(2)
    # Values are sparse enough that some partitions contain only nulls.
    rows = [
        (
            rng.choice(KEYS),
            position,
            rng.randrange(-9, 9) if rng.random() < 0.03 else None,
        )
        for position in range(400)
    ]
    rows.append(("alone", 400, 5))
    value = col("value")
    groups = SortedGroups(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        [-col("place")],
    )
    result = groups.scan(
        a=sum_before(value),
        b=sum_after(value),
        c=max_before(value),
        d=last_before(value),
        e=first_after(value),
    )

    def compute_expected_row(key, position, row_value):
        non_null = [
            (pos, value)
            for group_key, pos, value in reversed(rows)
            if group_key == key and value is not None
        ]
        before = [v for pos, v in non_null if pos > position]
        after = [v for pos, v in non_null if pos < position]
        neighbours = before[-1] if before else None, after[0] if after else None
        return (
            key,
            position,
            row_value,
            sum(before),
            sum(after),
            max(before, default=None),
            *neighbours,
        )

    assert_same_rows(
        result.rows.collect(), [compute_expected_row(*row) for row in rows]
    )


def test_hot_key_is_spread_evenly_across_partitions(spark):
    df = spark.range(8000).withColumn("key", lit("hot"))
    scanned_df = SortedGroups(df, ["key"], ["id"]).scan(earlier=sum_before(lit(1))).rows
    partition_stats_df = scanned_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), every(col("earlier") == col("id")).alias("right")
    )
    assert all(stats.right and stats.n < 2000 for stats in partition_stats_df.collect())


def test_scan_shuffles_once_and_aggregates_only_boundary_groups(spark):
    df = spark.range(8000).withColumn("key", col("id") % 900)
    plan = get_query_plan(
        SortedGroups(df, ["key"], ["id"]).scan(earlier=sum_before(lit(1))).rows
    )
    rows_plan, carry_plan = plan.split("BroadcastExchange")
    assert re.findall(r"Exchange (\w+)", rows_plan) == ["shufflepartitionidpassthrough"]
    assert (
        re.search(r"partial_sum.*\n(.*Project.*\n)?.*Filter", carry_plan)
        and "rangepartitioning" not in plan
    )


@pytest.mark.parametrize(
    "order",
    ["0", "double('NaN')", "timestamp_ntz'9999-12-31 23:59:59.999999'", "id % 2 = 0"],
)
def test_tied_rows_are_split_across_partitions(spark, order):
    df = spark.range(4000).select(lit("hot").alias("key"), expr(order).alias("order"))
    scanned_df = (
        SortedGroups(df, ["key"], ["order"])
        .scan(earlier=sum_before(lit(1)), later=sum_after(lit(1)))
        .rows
    )
    actual = scanned_df.select(
        "earlier", "later", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (position, 3999 - position) for position in range(4000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 1000


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_add_row_numbers(spark, size):
    words = [f"{random.Random(index).random()}" for index in range(size)]
    numbered_df = add_row_numbers(
        spark.createDataFrame([(word,) for word in words], "word string"),
        ["word"],
        "no",
        start=10,
    )
    assert dict(numbered_df.collect()) == {
        word: row_no for row_no, word in enumerate(sorted(words), start=10)
    }


@pytest.mark.parametrize("gap", [0, 2])
def test_merge_intervals(spark, gap):
    rng = random.Random(gap)
    intervals = [
        (rng.choice(KEYS), start, start + rng.choice([0, 1, 2, 3]))
        for start in rng.choices(range(900), k=300)
    ]
    intervals.append(("hot", 100, 700))

    expected = []
    for key, start, end in sorted(
        intervals, key=lambda interval: (str(interval[0]), interval[1])
    ):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])

    def to_timestamps(rows):
        return [
            (
                key,
                *(
                    datetime(2021, 1, 1) + timedelta(hours=hour)
                    for hour in (start, end)
                ),
                *rest,
            )
            for key, start, end, *rest in rows
        ]

    df = spark.createDataFrame(
        to_timestamps(intervals), "key string, start timestamp_ntz, end timestamp_ntz"
    )
    assert_same_rows(
        merge_intervals(df, ["key"], "start", "end", gap * 3600, n=lit(1)).collect(),
        to_timestamps(expected),
    )


def test_exact_median(spark):
    rng = random.Random(3)
    values = [(rng.choice(KEYS), float(rng.randrange(60))) for _ in range(500)]
    values += [
        ("one", 4.0),
        ("two", 1.0),
        ("two", 2.0),
        *[("tied", value) for value in (1.0, 1.0, 1.0, 9.0)],
    ]
    counts_df = spark.createDataFrame(
        [(*pair, n) for pair, n in Counter(values).items()],
        "key string, value double, n long",
    )
    expected = {
        key: statistics.median(value for group_key, value in values if group_key == key)
        for key, _ in values
    }
    assert dict(exact_median(counts_df, ["key"], "value", "n").collect()) == expected


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 300)}}
    parents |= {
        400: 400,
        401: 402,
        402: 403,
        403: 401,
        404: 403,
        405: 404,
        500: 999,
        501: 500,
        502: 500,
    }

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    nodes_df = materialize(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert_same_rows(
        resolve_roots(nodes_df, "node", "parent").collect(),
        [(*edge, *find_root(edge[0])) for edge in parents.items()],
    )
