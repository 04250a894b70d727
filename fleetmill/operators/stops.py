"""Operators for the stop events that trucks report in the machine event feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    when,
    zeroifnull,
)

from fleetmill.functions.dates import hours_between, month_start, seconds_between
from fleetmill.functions.equipment import equipment_key, has_equipment_key
from fleetmill.operators.intervals import merge_intervals
from fleetmill.operators.ordering import (
    SortedGroups,
    first_after,
    last_before,
    sum_before,
)
from fleetmill.settings import PLANNED_STOP, RUNNING, UNPLANNED_STOP
from fleetmill.workspace import block_filter_pushdown

LATE_AFTER_HOURS = 24
BURST_GAP_MINUTES = 60


def filter_valid_events(raw_events: DataFrame, states: Sequence[str]) -> DataFrame:
    """Return events in the given states that have a timestamp and an equipment key. Duplicates are not removed."""
    filtered = raw_events.where(col("tipo").isin(*states) & col("momento").isNotNull())
    keyed = filtered.select(
        "evento_id",
        equipment_key(col("tractor")).alias("equipo"),
        "momento",
        "tipo",
        "received_at",
    )
    return block_filter_pushdown(keyed).where(has_equipment_key())


def _is_unplanned() -> Column:
    return col("tipo") == UNPLANNED_STOP


def unplanned_stop_hours(raw_events: DataFrame) -> DataFrame:
    """Aggregate unplanned stop counts and hours per truck and month. A stop ends at the truck's next state change."""
    changes = filter_valid_events(raw_events, [UNPLANNED_STOP, PLANNED_STOP, RUNNING])
    changes = changes.select(
        "evento_id", "equipo", "momento", _is_unplanned().alias("unplanned")
    ).distinct()
    timeline = SortedGroups(changes, ["equipo"], ["momento", "evento_id"]).scan(
        until=first_after(col("momento"))
    )
    hours = hours_between(col("momento"), col("until"))
    return (
        timeline.rows.where("unplanned")
        .groupBy("equipo", month_start(col("momento")).alias("periodo"))
        .agg(
            count("*").alias("stops"),
            count_if(col("until").isNull()).alias("open_stops"),
            zeroifnull(F.sum(hours)).alias("stop_hours"),
            F.max(hours).alias("longest_hours"),
        )
    )


def stops_before_failure(
    orders: DataFrame, raw_events: DataFrame, lookback_hours: int = 72
) -> DataFrame:
    """Return the count and the first and last time of the unplanned stops in each failure's lookback window.

    Each failure adds two boundary rows to the truck's stop timeline, at the start and end of its window. The stop
    count is the difference between the running counts at those rows, which avoids a range join of stops to failures.
    """
    stops = (
        filter_valid_events(raw_events, [UNPLANNED_STOP])
        .select("evento_id", "equipo", col("momento").alias("at"))
        .distinct()
    )
    window_start = col("inicio") - make_dt_interval(hours=lit(lookback_hours))
    boundaries = (
        orders.where("falla")
        .select("orden", "equipo", "inicio", explode(lit([True, False])).alias("opens"))
        .withColumn("at", when(col("opens"), window_start).otherwise(col("inicio")))
    )
    # Boundary rows have a null event id and sort first on ties, so the window includes its start but not its end.
    stop_time = when(col("opens").isNull(), col("at"))
    timeline = (
        SortedGroups(
            boundaries.unionByName(stops, allowMissingColumns=True),
            ["equipo"],
            ["at", "evento_id", "orden"],
        )
        .scan(
            stops_so_far=sum_before(stop_time.isNotNull().cast("int")),
            first_stop=first_after(stop_time),
            last_stop=last_before(stop_time),
        )
        .rows
    )

    def get_boundary_value(name: str, is_start: bool) -> Column:
        return F.max(when(col("opens") == is_start, col(name)))

    stop_count = get_boundary_value(
        "stops_so_far", is_start=False
    ) - get_boundary_value("stops_so_far", is_start=True)
    return (
        timeline.where("opens is not null")
        .groupBy("orden", "equipo", "inicio")
        .agg(
            stop_count.alias("stops"),
            when(stop_count > 0, get_boundary_value("first_stop", is_start=True)).alias(
                "first_stop"
            ),
            when(stop_count > 0, get_boundary_value("last_stop", is_start=False)).alias(
                "last_stop"
            ),
        )
    )


def count_daily_stops(stops: DataFrame) -> DataFrame:
    """Count deduplicated stop events per truck and day, and how many of them arrived more than a day late."""
    is_late = (
        seconds_between(col("momento"), col("received_at")) > LATE_AFTER_HOURS * 3600
    )
    return stops.groupBy("equipo", col("momento").cast("date").alias("day")).agg(
        count_if(_is_unplanned()).alias("unplanned"),
        count_if(col("tipo") == PLANNED_STOP).alias("planned"),
        count_if(is_late).alias("late"),
    )


def stops_to_bursts(stops: DataFrame) -> DataFrame:
    """Convert each deduplicated stop event to a single-event burst, as input for ``merge_bursts``."""
    event_time = col("momento")
    return stops.select(
        "equipo",
        event_time.alias("first_stop"),
        event_time.alias("last_stop"),
        lit(1).cast("long").alias("stops"),
    )


def merge_bursts(bursts: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Merge each truck's consecutive bursts that are at most ``gap_minutes`` apart."""
    return merge_intervals(
        bursts,
        ["equipo"],
        "first_stop",
        "last_stop",
        gap_minutes * 60,
        stops=col("stops"),
    )
