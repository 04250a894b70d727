"""Approximate quantiles and distinct counts from bounded-size sketches that merge across tasks and months."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from fleetmill.functions.equipment import has_equipment_key
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange
from fleetmill.workspace import block_filter_pushdown

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 registers take at most 16 KB per sketch and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _approx_quantiles(
    value_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build quantile aggregates that share one sketch per group. Each returns an observed value, not interpolated."""
    quantiles = percentile_approx(
        value_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_repair_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 repair hours per fault code."""
    return (
        orders.where("falla and horas is not null")
        .groupBy("tipo_averia")
        .agg(
            count("*").alias("repairs"),
            *_approx_quantiles(
                "horas", {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
            ),
        )
    )


def estimate_payload_quantiles(trips: DataFrame, trucks: DataFrame) -> DataFrame:
    """Estimate each truck's p05, p50 and p95 payload, and add its rated capacity."""
    probabilities = {"p05_t": 0.05, "p50_t": 0.5, "p95_t": 0.95}
    loaded_trips = block_filter_pushdown(trips.select("equipo", "toneladas")).where(
        has_equipment_key() & (col("toneladas") > 0)
    )
    quantiles_df = loaded_trips.groupBy("equipo").agg(
        count("*").alias("trips"), *_approx_quantiles("toneladas", probabilities)
    )
    return quantiles_df.join(trucks, "equipo", "left").select(
        "equipo", "trips", "capacidad_t", *probabilities
    )


def build_activity_sketches(
    trips: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Return one row per month with the trip count and HyperLogLog sketches of trucks and truck-days."""
    trip_days = block_filter_pushdown(
        trips.select("equipo", "year", "month", col("fecha").cast("date").alias("day"))
    )
    return (
        trip_days.where(has_equipment_key() & years.holds(col("year")))
        .groupBy("year", "month")
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64("equipo"), HLL_LG_CONFIG_K).alias("trucks"),
            hll_sketch_agg(xxhash64("equipo", "day"), HLL_LG_CONFIG_K).alias(
                "truck_days"
            ),
        )
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate active trucks and truck-days per month, per year and overall, using only the monthly sketches."""
    level = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    estimates = sketches.rollup("year", "month").agg(
        level.alias("level"),
        F.sum("trips").alias("trips"),
        _estimate_distinct_count("trucks").alias("n_equipment"),
        _estimate_distinct_count("truck_days").alias("truck_days"),
    )
    return estimates.select(
        "level", "year", "month", "trips", "n_equipment", "truck_days"
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Aggregate sketches into a distinct count estimate.

    An unmerged sketch's estimate depends on row order, so the result is also unioned with itself.
    """
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))
