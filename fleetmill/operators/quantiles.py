"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from fleetmill.operators.ordering import SortedGroups, sum_after, sum_before


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from a frequency table with one row per distinct value.

    The built-in ``median`` collects a group's values in one buffer. This instead keeps the values for which neither
    the smaller nor the greater values form a majority, which leaves one or two middle values to average.
    """
    frequency = col(count_col)
    cumulative_df = (
        SortedGroups(
            value_counts.select(*keys, value_col, count_col).dropna(subset=value_col),
            keys,
            [value_col],
        )
        .scan(_smaller=sum_before(frequency), _greater=sum_after(frequency))
        .rows
    )
    middle_values_df = cumulative_df.where(
        F.abs(col("_smaller") - col("_greater")) <= frequency
    )
    return middle_values_df.groupBy(*keys).agg(avg(value_col).alias("median"))
