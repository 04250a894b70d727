"""Failure analysis: repeat failures, usage between failures, preventive effectiveness and Pareto ranking.

Records of different types are matched by combining them into one timeline per truck and taking each row's nearest
preceding or following event. The cost scales with the number of rows rather than the number of row pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from fleetmill.functions.dates import hours_between
from fleetmill.functions.equipment import has_equipment_key
from fleetmill.functions.numbers import total
from fleetmill.operators.ordering import (
    SortedGroups,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from fleetmill.operators.orders import is_preventive
from fleetmill.workspace import block_filter_pushdown

THIRTY_DAYS_IN_HOURS = 720
TRIP_MEASURES = ("toneladas", "horas_operacion", "km")


def repeat_failures(
    orders: DataFrame, within_hours: float = THIRTY_DAYS_IN_HOURS
) -> DataFrame:
    """Return failures that recur on the same truck and component within ``within_hours``, with the streak length."""
    failures = orders.where("falla and componente is not null").select(
        "orden", "equipo", "componente", "inicio", "centro_trabajo"
    )
    gap_hours = hours_between(col("previous.inicio"), col("inicio"))
    is_repeat = coalesce(gap_hours <= within_hours, lit(False))
    timeline = (
        SortedGroups(failures, ["equipo", "componente"], ["inicio", "orden"])
        .scan(
            previous=last_before(struct("orden", "inicio", "centro_trabajo")),
            earlier=sum_before(lit(1)),
        )
        .scan(before_streak=last_before(when(~is_repeat, col("earlier"))))
        .rows
    )
    return timeline.where(is_repeat).select(
        "orden",
        "equipo",
        "componente",
        "inicio",
        col("previous.orden").alias("previous_orden"),
        col("previous.centro_trabajo").alias("previous_centro"),
        gap_hours.alias("gap_hours"),
        (col("earlier") - col("before_streak") + 1).alias("streak"),
    )


def usage_between_failures(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Sum each truck's trips, tonnes, operating hours and kilometres between consecutive failures."""
    failures = orders.where("falla").select(
        "equipo", col("inicio").alias("at"), "orden"
    )
    trip_totals = (
        block_filter_pushdown(
            trips.select("equipo", col("fecha").alias("at"), *TRIP_MEASURES)
        )
        .where(has_equipment_key() & col("at").isNotNull())
        .groupBy("equipo", "at")
        .agg(
            count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in TRIP_MEASURES),
        )
    )
    events = failures.unionByName(trip_totals, allowMissingColumns=True)
    # Failures sort first on ties, so a trip at the exact start of a failure counts towards the next failure.
    failure_start = when(col("orden").isNotNull(), col("at"))
    timeline = (
        SortedGroups(events, ["equipo"], ["at", isnull("orden"), "orden"])
        .scan(
            next_failure=first_after(col("orden")),
            last_start=last_before(failure_start),
        )
        .rows
    )
    intervals = timeline.groupBy(
        coalesce("orden", "next_failure").alias("ended_by"), "equipo"
    ).agg(
        F.max(failure_start).alias("inicio"),
        F.max(when(col("orden").isNotNull(), col("last_start"))).alias(
            "previous_inicio"
        ),
        zeroifnull(F.sum("trips")).alias("trips"),
        *(total(name).alias(name) for name in TRIP_MEASURES),
    )
    return intervals.where("previous_inicio is not null").withColumnRenamed(
        "ended_by", "orden"
    )


def preventive_effectiveness(orders: DataFrame) -> DataFrame:
    """Match each completed preventive order to the truck's first failure at or after its end, if any."""
    is_completed_preventive = (
        is_preventive() & has_equipment_key() & col("horas").isNotNull()
    )
    events = orders.where(is_completed_preventive | col("falla")).select(
        "orden",
        "equipo",
        "centro_trabajo",
        "falla",
        when(col("falla"), col("inicio")).otherwise(col("fin")).alias("at"),
    )
    timeline = SortedGroups(events, ["equipo"], ["at", "falla", "orden"]).scan(
        failure=first_after(when(col("falla"), struct("orden", "at")))
    )
    hours_to_failure = hours_between(col("at"), col("failure.at"))
    return timeline.rows.where("not falla").select(
        "orden",
        "equipo",
        "centro_trabajo",
        col("at").alias("fin"),
        col("failure.orden").alias("next_failure_orden"),
        hours_to_failure.alias("hours_to_failure"),
        coalesce(hours_to_failure <= THIRTY_DAYS_IN_HOURS, lit(False)).alias(
            "failed_in_30_days"
        ),
    )


def failure_pareto(orders: DataFrame, vital_percent: int = 80) -> DataFrame:
    """Rank each workshop's components by failure count, flagging those that cover ``vital_percent`` as ``vital``."""
    components = (
        orders.where("falla")
        .groupBy("centro_trabajo", "componente")
        .agg(
            count("*").alias("failures"),
            zeroifnull(F.sum("horas")).alias("repair_hours"),
        )
    )
    failures = col("failures")
    preceding_failures = col("above")
    ranked = (
        SortedGroups(
            components,
            ["centro_trabajo"],
            [-failures, isnull("componente"), "componente"],
        )
        .scan(
            above=sum_before(failures),
            below=sum_after(failures),
            ranks_above=sum_before(lit(1)),
        )
        .rows
    )
    workshop_total = preceding_failures + failures + col("below")
    return ranked.select(
        *components.columns,
        (col("ranks_above") + 1).cast("int").alias("rank"),
        (failures / workshop_total).alias("share"),
        ((preceding_failures + failures) / workshop_total).alias("cumulative_share"),
        (preceding_failures * 100 < workshop_total * vital_percent).alias("vital"),
    )
