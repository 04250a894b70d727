"""Classify web page captures against a URL blocklist as of their fetch time.

The blocklist is a change log. Each entry marks a ``pattern`` as blocked (``action`` is ``block``), exempt
(``allow``) or delisted (``remove``), effective from ``listed_at``. A pattern is a domain, which also matches its
subdomains, with an optional path, which also matches its subpaths. The log is converted to validity intervals,
and an as-of join finds the interval in effect at each capture's fetch time.

Matching ignores case, scheme, user info, port, query, fragment, percent-encoding in the path and a host's trailing dot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    least,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    trim,
    try_url_decode,
    when,
)

from fleetmill.operators.joins import join_dimension
from fleetmill.operators.ordering import SortedGroups, first_after, last_before
from fleetmill.workspace import materialize, materialize_to_parquet

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]

_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+(\[[0-9a-f:.]++\]|[^/?#:@\s]++)(?::\d*+)?+(?=[/?#]|$)([^?#]*+)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[\d.]+)$"
# Maximum hostname length allowed by DNS.
_MAX_HOST_LENGTH = 253


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert the log to listings with ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``.

    A listing is valid from its own timestamp (inclusive) to its pattern's next entry (exclusive); a null bound is
    open-ended. Timestamp ties resolve to the highest-precedence action, then to the category that sorts last.
    Entries with an unparseable pattern or an unknown action are ignored.
    """
    host, segments = _parse_host_and_segments(col("pattern"))
    valid_entries_df = entries_df.select(
        when(host.isNotNull(), concat_ws("/", host, segments)).alias("pattern"),
        col("listed_at").alias("valid_from"),
        array_position(lit(ACTIONS), lower(trim("action")))
        .cast("int")
        .alias("strength"),
        "category",
    ).where("pattern is not null and strength > 0")
    changes_df = valid_entries_df.groupBy("pattern", "valid_from").agg(
        F.max(struct("strength", "category")).alias("entry")
    )
    intervals_df = (
        SortedGroups(changes_df, ["pattern"], ["valid_from"])
        .scan(valid_to=first_after(col("valid_from")))
        .rows
    )
    action = element_at(lit(ACTIONS), col("entry.strength")).alias("action")
    return intervals_df.select(
        "pattern", action, "entry.category", "valid_from", "valid_to"
    ).where("action != 'remove'")


def classify_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return a ``verdict`` and a ``keep`` flag for each row of ``captures_df`` (``page_id``, ``url``, ``fetched_at``).

    Among listings valid at fetch time, the most specific match (longest domain, then longest path) applies, and its
    columns are included in the output. The verdict is ``blocked``, ``allowed``, ``unlisted``, or ``invalid`` for a
    null URL or unparseable host; ``keep`` is false for ``blocked`` and ``invalid``. A capture with a null fetch time
    is evaluated against the latest state of the blocklist. Duplicate rows and null IDs are preserved.
    """
    intervals_df = materialize(build_validity_intervals(entries_df))
    host, segments = _parse_host_and_segments(col("url"))
    parsed_df = captures_df.select(
        "page_id", "url", "fetched_at", host.alias("host"), segments.alias("segments")
    )
    parsed_df = materialize_to_parquet(
        parsed_df.withColumn("row_id", monotonically_increasing_id())
    )

    # Popular domains are too skewed for one task, so their captures and listings are sorted together in slices.
    listings_df = intervals_df.select(
        "pattern", col("valid_from").alias("time"), struct("*").alias("listing")
    )
    timeline_df = listings_df.unionByName(
        _find_matching_patterns(parsed_df, intervals_df), allowMissingColumns=True
    )
    time = col("time")
    valid_to = col("latest.valid_to")
    is_undated_capture = col("row_id").isNotNull() & time.isNull()
    sorted_timeline = SortedGroups(
        timeline_df, ["pattern"], [is_undated_capture, "time", "row_id"]
    )
    as_of_df = sorted_timeline.scan(latest=last_before(col("listing"))).rows.where(
        "row_id is not null and latest is not null"
    )
    active_matches_df = as_of_df.where(valid_to.isNull() | (time < valid_to))
    best_match_df = active_matches_df.groupBy("row_id").agg(
        max_by("latest", "specificity").alias("listing")
    )

    verdict = (
        when(col("host").isNull(), "invalid")
        .when(col("listing.action") == "block", "blocked")
        .when(col("listing.action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    classified_df = parsed_df.join(best_match_df, "row_id", "left").withColumn(
        "verdict", verdict
    )
    keep = col("verdict").isin("allowed", "unlisted").alias("keep")
    return classified_df.select(
        "page_id", "url", "fetched_at", "host", "verdict", keep, "listing.*"
    ).drop("action")


def _parse_host_and_segments(url: Column) -> tuple[Column, Column]:
    normalized_url = lower(trim(url.cast("string")))
    host = rtrim(regexp_extract(normalized_url, _URL_PATTERN, 1), lit("."))
    path = regexp_extract(normalized_url, _URL_PATTERN, 2)
    segments = array_remove(split(lower(coalesce(try_url_decode(path), path)), "/"), "")
    return when(length(host).between(1, _MAX_HOST_LENGTH), host), segments


def _find_matching_patterns(parsed_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Match each capture to patterns listed at any time. Candidate paths are capped at the deepest listed path."""
    patterns_df = intervals_df.select("pattern").distinct()
    max_depth = (
        patterns_df.agg(F.max(regexp_count("pattern", lit("/")))).first()[0] or 0
    )
    host = col("host")
    num_labels = size(split(host, r"\."))
    exploded_df = (
        parsed_df.where(host.isNotNull())
        .withColumn(
            "labels",
            explode(
                sequence(
                    when(host.rlike(_IP_ADDRESS_PATTERN), num_labels).otherwise(1),
                    num_labels,
                )
            ),
        )
        .withColumn(
            "depth", explode(sequence(lit(0), least(size("segments"), lit(max_depth))))
        )
    )
    domain = call_function("substring_index", host, lit("."), -col("labels"))
    candidates_df = exploded_df.select(
        concat_ws("/", domain, F.slice("segments", 1, col("depth"))).alias("pattern"),
        col("fetched_at").alias("time"),
        "row_id",
        struct("labels", "depth").alias("specificity"),
    )
    return join_dimension(
        candidates_df, patterns_df, ["pattern"], "left_semi", spread_by="row_id"
    )
