"""Skew-resistant running aggregates, previous/next value lookups and row numbers.

A window partitioned by truck sends all of a truck's rows to one task, and one shared code can hold a third of
the fleet's rows. This module range-partitions rows on the full sort key instead, which splits even the largest
group into buckets (slices) of normal size. Each row is shuffled once, to its bucket. Windows run within each
bucket, and a group that spans a bucket boundary carries a single partial aggregate row over to its next bucket.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from fleetmill.operators.joins import null_safe_join
from fleetmill.workspace import materialize

ROWS_PER_BUCKET = 20_000
_SAMPLES_PER_BUCKET = 100

_BUCKET_COL = "_slice"
_POSITION_COL = "_position"
_ROW_ID_COL = "_row_id"

# monotonically_increasing_id() stores the row number within the partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1

_BEFORE, _AFTER = 1, -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows of a group, excluding the current row.

    ``over_frame`` is the window function, ``of_slice`` aggregates a whole bucket given its sort key, and ``combine``
    merges the result within the row's own bucket with the carry-over from the other buckets.
    """

    value: Column
    side: int
    over_frame: Callable[[Column], Column]
    of_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return _running_sum(value, _BEFORE)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over the following rows, or 0 if there are none."""
    return _running_sum(value, _AFTER)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate(
        value, _BEFORE, F.max, lambda order_key: F.max(value), greatest
    )


def last_before(value: Column) -> RunningAggregate:
    """Return the nearest preceding non-null value."""
    return _nearest_non_null(value, _BEFORE)


def first_after(value: Column) -> RunningAggregate:
    """Return the nearest following non-null value."""
    return _nearest_non_null(value, _AFTER)


def _running_sum(value: Column, side: int) -> RunningAggregate:
    def combine(local_sum: Column, carried_sum: Column) -> Column:
        return coalesce(local_sum + carried_sum, local_sum, carried_sum, lit(0))

    return RunningAggregate(value, side, F.sum, lambda order_key: F.sum(value), combine)


def _nearest_non_null(value: Column, side: int) -> RunningAggregate:
    def aggregate_bucket(order_key: Column) -> Column:
        return (max_by if side == _BEFORE else min_by)(
            value, when(value.isNotNull(), order_key)
        )

    return RunningAggregate(
        value, side, partial(last, ignorenulls=True), aggregate_bucket, coalesce
    )


class SortedGroups:
    """Rows sorted within groups, with support for running aggregates over preceding or following rows."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> None:
        """Eagerly materialize ``rows`` and compute the bucket bounds. ``order_by`` sorts ascending, nulls first."""
        self._keys = keys
        self._order = [
            col(expr) if isinstance(expr, str) else expr
            for expr in (*order_by, _ROW_ID_COL)
        ]
        self._group, self._place = _positional_struct(
            map(col, keys)
        ), _positional_struct(self._order)
        sort_key = struct(self._group.alias("group"), self._place.alias("place"))

        rows = materialize(rows.withColumn(_ROW_ID_COL, monotonically_increasing_id()))
        self._cuts, self._slices = _sample_range_bounds(rows, sort_key)
        self._sliced = rows.withColumn(
            _BUCKET_COL, _find_bucket_index(sort_key, self._cuts, self._slices)
        )
        # Give each bucket its own partition. With hash partitioning, several buckets of a hot key could collide.
        self._placed = self._sliced.repartitionById(self._slices, _BUCKET_COL)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_BUCKET_COL, _ROW_ID_COL)

    def scan(self, **aggregates: RunningAggregate) -> SortedGroups:
        """Add one column per running aggregate. An aggregate that depends on another needs a separate call."""
        windowed_df = self._placed.withColumns(
            {
                name: agg.over_frame(agg.value).over(
                    _one_sided_window([_BUCKET_COL, *self._keys], self._order, agg.side)
                )
                for name, agg in aggregates.items()
            }
        )
        if self._slices > 1:
            # Only one group can span each boundary, so a bucket has at most two carry-over rows: safe to broadcast.
            windowed_df = null_safe_join(
                windowed_df,
                broadcast(self._carries(aggregates)),
                [_BUCKET_COL, *self._keys],
            )
        carry_cols = {
            name: col("_carried")[name] if self._slices > 1 else lit(None)
            for name in aggregates
        }
        combined_df = windowed_df.withColumns(
            {
                name: agg.combine(col(name), carry_cols[name])
                for name, agg in aggregates.items()
            }
        )
        result = copy(self)
        result._sliced = result._placed = combined_df.drop("_carried")
        return result

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each bucket of a group that spans a boundary, compute the carry-over from the group's other buckets."""
        lower_bound_group, upper_bound_group = (
            get(self._cuts["group"], col(_BUCKET_COL) + offset) for offset in (-1, 0)
        )
        boundary_groups_df = self._sliced.where(
            (self._group == lower_bound_group) | (self._group == upper_bound_group)
        )
        partial_aggs_df = boundary_groups_df.groupBy(_BUCKET_COL, *self._keys).agg(
            *(agg.of_slice(self._place).alias(name) for name, agg in aggregates.items())
        )
        carry_cols = (
            agg.over_frame(col(name))
            .over(_one_sided_window(self._keys, [col(_BUCKET_COL)], agg.side))
            .alias(name)
            for name, agg in aggregates.items()
        )
        return partial_aggs_df.select(
            _BUCKET_COL, *self._keys, struct(*carry_cols).alias("_carried")
        )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order. Only one count per partition is collected."""
    bucketed_df = _sort_into_buckets(rows, order_by)
    bucket_sizes = dict(bucketed_df.groupBy(_BUCKET_COL).count().collect())
    offsets = accumulate(
        (bucket_sizes.get(index, 0) for index in range(max(bucket_sizes, default=0))),
        initial=start,
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), col(_BUCKET_COL)
    )
    return bucketed_df.withColumn(output_col, offset + col(_POSITION_COL)).drop(
        _BUCKET_COL, _POSITION_COL
    )


def _sort_into_buckets(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows. Bounds are sampled, so materialize to give all readers the same buckets."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        sorted_df.withColumns(
            {_BUCKET_COL: spark_partition_id(), _POSITION_COL: position}
        )
    )


def _positional_struct(columns: Iterable[Column]) -> Column:
    return struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


def _sample_range_bounds(rows: DataFrame, sort_key: Column) -> tuple[Column, int]:
    """Return a constant array of the inclusive upper bounds of all buckets but the last, and the bucket count."""
    conf = rows.sparkSession.conf
    row_count = rows.count()
    num_buckets = int(conf.get("spark.sql.shuffle.partitions"))
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        num_buckets = min(num_buckets, math.ceil(row_count / ROWS_PER_BUCKET))
    if min(num_buckets, row_count) <= 1:
        return array(), 1

    sample_interval = max(1, row_count // (num_buckets * _SAMPLES_PER_BUCKET))
    sampled_df = rows.where(pmod(xxhash64(_ROW_ID_COL), lit(sample_interval)) == 0)
    sample_keys_df = sampled_df.agg(sort_array(collect_list(sort_key)).alias("sample"))
    bound_indices = sequence(lit(1), lit(num_buckets - 1))
    bounds = transform(
        bound_indices,
        lambda index: get("sample", (index / num_buckets * size("sample")).cast("int")),
    )
    # JSON round-trips any type without parsing it in Python. A lossy conversion only shifts the affected bound.
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    bounds_json = sample_keys_df.select(to_json(bounds, json_options)).first()[0]
    return (
        sort_array(
            from_json(
                lit(bounds_json), sample_keys_df.schema["sample"].dataType, json_options
            )
        ),
        num_buckets,
    )


def _find_bucket_index(sort_key: Column, bounds: Column, num_buckets: int) -> Column:
    """Find a sort key's bucket index, the number of bounds below it, by binary search."""
    if num_buckets == 1:
        return lit(0)

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) < sort_key, index + step).otherwise(
            index
        )

    return aggregate(
        lit([2**power for power in reversed(range((num_buckets - 1).bit_length()))]),
        lit(0),
        advance,
    )


def _one_sided_window(
    partition_by: Sequence[str], order_by: Sequence[Column], side: int
) -> WindowSpec:
    sort_cols = [expr.asc() if side == _BEFORE else expr.desc() for expr in order_by]
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
