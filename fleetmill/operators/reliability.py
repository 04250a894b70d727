"""Standard reliability indicators. Each expects the latest version of every order and aggregates the orders once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    try_divide,
    when,
)

from fleetmill.functions.dates import hours_between
from fleetmill.functions.equipment import has_equipment_key
from fleetmill.functions.numbers import decimal_sum, total
from fleetmill.operators.orders import is_corrective
from fleetmill.workspace import materialize

DEFAULT_HORIZONS_HOURS = (24, 168, 720)
MIN_PROBABILITY = 1e-300


def compute_truck_indicators(orders: DataFrame) -> DataFrame:
    """Compute all per-truck work order indicators. Spark prunes the columns that the caller does not select."""
    is_failure = col("falla")
    failure_start = when(is_failure, col("inicio"))
    repair_hours = when(is_failure, col("horas"))
    truck_stats = (
        orders.where(has_equipment_key())
        .groupBy("equipo")
        .agg(
            count("*").alias("om_total"),
            count_if(is_corrective()).alias("om_pmm1"),
            total("costo").alias("total_cost"),
            count_if(is_failure).alias("failures"),
            F.min(failure_start).alias("first_failure"),
            F.max(failure_start).alias("last_failure"),
            count(repair_hours).alias("repairs"),
            count_if(is_failure & col("fin").isNull()).alias("open_failures"),
            count_if(is_failure & (col("fin") < col("inicio"))).alias("negative_spans"),
            avg(repair_hours).alias("mttr_hours"),
            F.max(repair_hours).alias("longest_hours"),
        )
    )
    # The gaps between consecutive failures sum to the first-to-last span, so their mean needs no sort.
    span_hours = hours_between(col("first_failure"), col("last_failure"))
    return truck_stats.withColumns(
        {
            "mtbf_hours": try_divide(span_hours, col("failures") - 1),
            "corrective_rate": col("om_pmm1") / col("om_total"),
        }
    )


def mtbf(orders: DataFrame) -> DataFrame:
    """Compute the mean calendar hours between failure starts per truck, or null with fewer than two failures."""
    return compute_truck_indicators(orders).select(
        "equipo", "failures", "first_failure", "last_failure", "mtbf_hours"
    )


def mttr(orders: DataFrame) -> DataFrame:
    """Compute the mean hours to repair per truck, and count failures excluded as open or of negative duration."""
    columns = (
        "repairs",
        "open_failures",
        "negative_spans",
        "mttr_hours",
        "longest_hours",
    )
    return compute_truck_indicators(orders).select("equipo", *columns)


def corrective_rate(orders: DataFrame) -> DataFrame:
    """Compute each truck's share of corrective orders, along with the fleet-wide rate."""
    truck_rates = materialize(
        compute_truck_indicators(orders).select(
            "equipo", "om_total", "om_pmm1", "corrective_rate"
        )
    )
    fleet_rate = truck_rates.agg(F.sum("om_pmm1") / F.sum("om_total"))
    return truck_rates.withColumn("fleet_rate", fleet_rate.scalar())


def reliability(
    orders: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS_HOURS
) -> DataFrame:
    """Compute the probability of no failure within each horizon (in hours), assuming a constant failure rate."""
    truck_horizons = mtbf(orders).select(
        "equipo", explode(lit(list(horizons))).alias("horizon_hours"), "mtbf_hours"
    )
    probability = exp(-try_divide("horizon_hours", "mtbf_hours"))
    return truck_horizons.withColumn(
        "reliability", when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)
    )


def cost_by_failure_type(orders: DataFrame) -> DataFrame:
    """Compute the total and mean cost per fault code. Unparseable costs are excluded, not treated as zero."""
    return (
        orders.where("falla")
        .groupBy("tipo_averia")
        .agg(
            count("*").alias("failures"),
            count("costo").alias("costed"),
            decimal_sum("costo").alias("total_cost"),
            try_divide(decimal_sum("costo"), count("costo")).alias("mean_cost"),
        )
    )
