"""Daily stop counts and burst alerts from the machine event stream.

Events can arrive months late and feed files can be delayed, so the queries are stateless and use no watermark.
State is kept in stored tables instead, and each batch updates only the month partitions its events fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from fleetmill.incremental.parts import month_part
from fleetmill.operators.stops import (
    BURST_GAP_MINUTES,
    count_daily_stops,
    merge_bursts,
    stops_to_bursts,
    filter_valid_events,
)
from fleetmill.settings import PLANNED_STOP, UNPLANNED_STOP
from fleetmill.sources.store import TableSpec, TableStore
from fleetmill.streaming.runner import start_incremental_query, read_table_stream
from fleetmill.workspace import materialize

MIN_STOPS_PER_ALERT = 3
_MONTH_BOUNDARY_PARTITION = -1


def _burst_partition() -> Column:
    """Return a burst's month partition, or the boundary partition if a stop in an adjacent month could extend it."""
    gap = make_dt_interval(mins=lit(BURST_GAP_MINUTES))
    start_month = month_part(col("first_stop") - gap)
    end_month = month_part(col("last_stop") + gap)
    return when(start_month == end_month, start_month).otherwise(
        _MONTH_BOUNDARY_PARTITION
    )


_BURST_SCHEMA = (
    "equipo string, first_stop timestamp_ntz, last_stop timestamp_ntz, stops bigint"
)
# Store bursts of every size, since late events can turn a single stop into an alert.
BURSTS = TableSpec("stop_bursts", _BURST_SCHEMA, _burst_partition)
ALERTS = TableSpec("stop_alerts", _BURST_SCHEMA, _burst_partition)
DAILY_STOPS = TableSpec(
    "daily_stops",
    "equipo string, day date, unplanned bigint, planned bigint, late bigint",
    lambda: month_part(col("day")),
)
# Duplicates of an event share its event time, so deduplication only needs to read that month's partition.
SEEN_EVENTS = TableSpec(
    "seen_events", "evento_id bigint, month int", lambda: col("month")
)


def deduplicate_events(store: TableStore, events_df: DataFrame) -> DataFrame:
    """Deduplicate events within and across batches, recording new ones as seen in the same transaction."""
    incoming_df = materialize(
        events_df.distinct().withColumn("month", month_part(col("momento")))
    )
    seen_df = store.read(SEEN_EVENTS, SEEN_EVENTS.parts_of(incoming_df))
    new_df = materialize(incoming_df.join(seen_df, "evento_id", "left_anti"))
    store.append(SEEN_EVENTS, new_df.select(*seen_df.columns))
    return new_df.drop("month")


def start_daily_stops(
    feed_dir: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``DAILY_STOPS`` from the event feed."""

    def merge_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        count_aggs = (
            F.sum(name).alias(name) for name in ("unplanned", "planned", "late")
        )
        return existing_df.unionByName(new_df).groupBy("equipo", "day").agg(*count_aggs)

    def process_batch(stops_df: DataFrame) -> None:
        store.merge(
            DAILY_STOPS,
            count_daily_stops(deduplicate_events(store, stops_df)),
            merge_counts,
        )

    events_df = read_table_stream(store.spark, feed_dir, "machine_events")
    return start_incremental_query(
        filter_valid_events(events_df, [UNPLANNED_STOP, PLANNED_STOP]),
        store,
        process_batch,
        every,
    )


def start_stop_bursts(
    feed_dir: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``ALERTS`` from the event feed, replacing alerts that late stops extend or merge."""

    def process_batch(stops_df: DataFrame) -> None:
        new_bursts_df = materialize(
            stops_to_bursts(deduplicate_events(store, stops_df))
        )
        # A stop near a month boundary can still extend a burst stored in its own month's partition.
        months = {
            row[0]
            for row in new_bursts_df.select(month_part(col("first_stop")))
            .distinct()
            .collect()
        }
        if months:
            partitions = {*months, _MONTH_BOUNDARY_PARTITION}
            bursts_df = materialize(
                merge_bursts(store.read(BURSTS, partitions).unionByName(new_bursts_df))
            )
            store.replace(BURSTS, bursts_df, partitions)
            store.replace(
                ALERTS, bursts_df.where(col("stops") >= MIN_STOPS_PER_ALERT), partitions
            )

    events_df = read_table_stream(store.spark, feed_dir, "machine_events")
    return start_incremental_query(
        filter_valid_events(events_df, [UNPLANNED_STOP]), store, process_batch, every
    )
