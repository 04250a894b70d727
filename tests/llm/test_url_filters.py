"""Tests for the point-in-time URL filter join, checked by replaying the change log per capture. All URLs are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from fleetmill.llm.url_filters import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from tests.building import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import SHUFFLE_JOIN_CONF, create_df_with_extra_columns

CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
FILTER_ENTRY_SCHEMA = (
    "pattern string, action string, category string, listed_at timestamp_ntz"
)


def day(day_of_month: int | None) -> datetime | None:
    return None if day_of_month is None else datetime(2021, 1, day_of_month)


def test_builds_validity_intervals_from_filter_entries(spark):
    entries = [
        ("Bad.example.", "block", "spam", 2),
        ("bad.example", "block", "spam", 2),
        ("bad.example", "remove", None, 5),
        ("http://bad.example/", "BLOCK", "x", 9),
        ("bad.example", "remove", None, 9),
        ("old.example/A/", "allow", None, None),
        ("old.example/a", "remove", None, 3),
        (None, "block", "x", 1),
        ("odd.example", "ponder", "x", 1),
    ]
    intervals_df = build_validity_intervals(
        spark.createDataFrame(
            [(*entry[:3], day(entry[3])) for entry in entries], FILTER_ENTRY_SCHEMA
        )
    )
    expected = [
        ("bad.example", "block", "spam", day(2), day(5)),
        ("bad.example", "block", "x", day(9), None),
        ("old.example/a", "allow", None, None, day(3)),
    ]
    assert_same_rows(intervals_df.collect(), expected)


@pytest.mark.parametrize(
    "settings", [{}, SHUFFLE_JOIN_CONF], ids=["one slice", "many slices"]
)
def test_classifies_captures_using_rules_as_of_fetch_time(spark, settings):
    rng = random.Random(3)
    hosts = ["hot.example"] * 6 + [
        "www.hot.example",
        "a.www.hot.example",
        "nothot.example",
        "other.test",
    ]
    paths = ["", "/a", "/a/b", "/ab", "/a/b/c"]
    days = [None, *range(1, 15)]
    entries = [
        tuple(map(rng.choice, ([*hosts, "test"], paths[:3], ACTIONS, days)))
        for _ in range(45)
    ]
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3] or 0, ACTIONS.index(entry[2]))
    )
    captures = [
        (page_id, rng.choice(hosts), rng.choice(paths), rng.choice(days))
        for page_id in range(600)
    ]

    def compute_expected_verdict(
        host: str, path: str, fetched_day: int | None
    ) -> tuple:
        action_by_rule = {}
        for domain, prefix, action, listed_day in sorted_entries:
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{prefix}/"
            )
            if is_match and (listed_day or 0) <= (fetched_day or 99):
                action_by_rule[len(domain), len(prefix), domain + prefix] = action
        most_specific_rule = max(
            (rule for rule, action in action_by_rule.items() if action != "remove"),
            default=None,
        )
        return (
            ("unlisted", None)
            if most_specific_rule is None
            else (f"{action_by_rule[most_specific_rule]}ed", most_specific_rule[2])
        )

    entries_df = spark.createDataFrame(
        [
            (host + path, action, "c", day(listed_day))
            for host, path, action, listed_day in entries
        ],
        FILTER_ENTRY_SCHEMA,
    )
    captures_df = create_df_with_extra_columns(
        spark,
        [
            (page_id, f"https://{host}{path}?q=/a", day(fetched_day))
            for page_id, host, path, fetched_day in captures
        ],
        CAPTURE_SCHEMA,
    )
    with session_settings(spark, settings):
        actual = (
            classify_captures(captures_df, entries_df)
            .select("page_id", "verdict", "pattern")
            .collect()
        )
    assert {row.verdict for row in actual} == {"blocked", "allowed", "unlisted"}
    assert_same_rows(
        actual,
        [(page_id, *compute_expected_verdict(*rest)) for page_id, *rest in captures],
    )


def test_classifies_obfuscated_and_malformed_urls(spark):
    verdicts = {
        " HTTPS://user:pw@WWW.Bad.Example.:8080#x": "blocked",
        "bad.example": "blocked",
        "http://good.example@bad.example/": "blocked",
        "http://bad.example@good.example/": "unlisted",
        "http://good.example/?next=bad.example": "unlisted",
        "http://good.example//%41dult/" + "x/" * 20_000: "blocked",
        "http://good.example/100%": "unlisted",
        "http://10.0.0.1/": "unlisted",
        "http://[::1]:80/": "blocked",
        "http://" + "a." * 500: "invalid",
        "http:///path": "invalid",
        "not a url": "invalid",
        "": "invalid",
        None: "invalid",
    }
    blocked_patterns = ("bad.example", "good.example/adult", "0.1", "[::1]")
    entries_df = spark.createDataFrame(
        [(pattern, "block", None, None) for pattern in blocked_patterns],
        FILTER_ENTRY_SCHEMA,
    )
    classified_df = classify_captures(
        create_df_with_extra_columns(
            spark, [(None, url, day(1)) for url in verdicts] * 2, CAPTURE_SCHEMA
        ),
        entries_df,
    )
    expected = [
        (url, verdict, verdict == "unlisted") for url, verdict in verdicts.items()
    ] * 2
    assert_same_rows(classified_df.select("url", "verdict", "keep").collect(), expected)


def test_handles_empty_inputs(spark):
    empty_entries_df = spark.createDataFrame([], FILTER_ENTRY_SCHEMA)
    assert (
        classify_captures(
            create_df_with_extra_columns(
                spark, [(1, "http://a.example", day(1))], CAPTURE_SCHEMA
            ),
            empty_entries_df,
        )
        .first()
        .keep
    )
    assert classify_captures(
        create_df_with_extra_columns(spark, [], CAPTURE_SCHEMA), empty_entries_df
    ).isEmpty()
