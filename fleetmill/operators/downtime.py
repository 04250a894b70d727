"""Downtime episodes, monthly availability and trips recorded during downtime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    when,
)

from fleetmill.functions.dates import (
    SECONDS_PER_HOUR,
    day_sequence,
    month_sequence,
    hours_between,
    month_start,
    seconds_between,
)
from fleetmill.functions.equipment import has_equipment_key
from fleetmill.functions.numbers import total
from fleetmill.operators.intervals import merge_intervals
from fleetmill.workspace import block_filter_pushdown


def downtime_episodes(orders: DataFrame) -> DataFrame:
    """Merge each truck's overlapping or adjacent orders into episodes, ignoring orders without a positive duration."""
    intervals = orders.where(has_equipment_key() & (col("horas") > 0)).select(
        "equipo", col("inicio").alias("down_from"), col("fin").alias("down_to"), "falla"
    )
    counts = {"n_orders": lit(1), "failures": col("falla").cast("int")}
    episodes = merge_intervals(intervals, ["equipo"], "down_from", "down_to", **counts)
    hours = hours_between(col("down_from"), col("down_to"))
    return episodes.select(
        "equipo", "down_from", "down_to", hours.alias("hours"), *counts
    )


def compute_monthly_availability(episodes: DataFrame) -> DataFrame:
    """Compute availability per truck and month, from the truck's first to its last month with downtime."""
    month = col("periodo")
    next_month = add_months("periodo", 1)
    overlap_seconds = seconds_between(
        greatest("down_from", month.cast("timestamp_ntz")),
        least("down_to", next_month.cast("timestamp_ntz")),
    )
    monthly_downtime = (
        episodes.withColumn(
            "periodo", explode(month_sequence(_first_month(), _last_month()))
        )
        .groupBy("equipo", month.alias("down_month"))
        .agg((F.sum(overlap_seconds) / SECONDS_PER_HOUR).alias("hours"))
    )

    # Fill the gaps between months with downtime. Each window partition has at most one row per month.
    next_down_month = lead("down_month").over(
        Window.partitionBy("equipo").orderBy("down_month")
    )
    months = monthly_downtime.withColumn(
        "until", coalesce(add_months(next_down_month, -1), "down_month")
    ).withColumn("periodo", explode(month_sequence(col("down_month"), col("until"))))
    return months.select(
        "equipo",
        "periodo",
        _calendar_hours(month, month).alias("calendar_hours"),
        when(month == col("down_month"), col("hours"))
        .otherwise(0.0)
        .alias("downtime_hours"),
    ).withColumn(
        "availability_pct",
        _availability_percent(col("downtime_hours"), col("calendar_hours")),
    )


def compute_overall_availability(episodes: DataFrame) -> DataFrame:
    """Compute availability per truck over the months of ``compute_monthly_availability``, without exploding them."""
    calendar_hours = _calendar_hours(F.min(_first_month()), F.max(_last_month()))
    return episodes.groupBy("equipo").agg(
        _availability_percent(F.sum("hours"), calendar_hours).alias("availability_pct")
    )


def haulage_during_downtime(episodes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the episodes with trips recorded on a day when the truck was down for the entire day.

    Both sides are reduced to one row per truck and day, which turns a range join into a one-to-one equi-join.
    """
    first_day = date_add(_exclusive_end_date("down_from"), 1)
    last_day = date_sub(col("down_to").cast("date"), 1)
    downtime_days = episodes.where(first_day <= last_day).withColumn(
        "day", explode(day_sequence(first_day, last_day))
    )
    daily_trips = (
        block_filter_pushdown(
            trips.select("equipo", col("fecha").cast("date").alias("day"), "toneladas")
        )
        .groupBy("equipo", "day")
        .agg(count("*").alias("trips"), total("toneladas").alias("toneladas"))
    )
    return (
        daily_trips.join(downtime_days, ["equipo", "day"])
        .groupBy("equipo", "down_from", "down_to")
        .agg(
            F.sum("trips").alias("trips"),
            count("*").alias("trip_days"),
            total("toneladas").alias("toneladas"),
        )
    )


def _exclusive_end_date(timestamp_col: str) -> Column:
    """Return the date one microsecond before a timestamp, so that midnight belongs to the previous day."""
    return (col(timestamp_col) - expr("interval 1 microsecond")).cast("date")


def _first_month() -> Column:
    return month_start(col("down_from"))


def _last_month() -> Column:
    return month_start(_exclusive_end_date("down_to"))


def _calendar_hours(first_month: Column, last_month: Column) -> Column:
    return datediff(add_months(last_month, 1), first_month) * 24.0


def _availability_percent(downtime_hours: Column, calendar_hours: Column) -> Column:
    return 100 * (1 - downtime_hours / calendar_hours)
