"""Merging of time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fleetmill.functions.dates import seconds_between
from fleetmill.operators.ordering import SortedGroups, max_before


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: float = 0,
    **counts: Column,
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most ``gap_seconds`` apart, summing ``counts``.

    Uses gaps-and-islands to avoid pairwise comparisons: an interval starts a new island if it begins more than
    ``gap_seconds`` after all preceding intervals have ended. Otherwise it belongs to the most recent island.
    """
    by_start = intervals.groupBy(*keys, start).agg(
        F.max(end).alias(end),
        *(F.sum(count).alias(name) for name, count in counts.items()),
    )
    is_new_island = coalesce(
        seconds_between(col("_reach"), col(start)) > gap_seconds, lit(True)
    )
    scanned = (
        SortedGroups(by_start, keys, [start])
        .scan(_reach=max_before(col(end)))
        .scan(_last_opened=max_before(when(is_new_island, col(start))))
        .rows
    )
    island_start = when(is_new_island, col(start)).otherwise(col("_last_opened"))
    return scanned.groupBy(*keys, island_start.alias(start)).agg(
        F.max(end).alias(end), *(F.sum(name).alias(name) for name in counts)
    )
