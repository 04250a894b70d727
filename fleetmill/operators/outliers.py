"""Outlier detection for trip weights, such as kilograms entered as tonnes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from fleetmill.functions.numbers import total
from fleetmill.operators.facts import MONTH_KEY
from fleetmill.operators.joins import join_dimension
from fleetmill.operators.quantiles import exact_median
from fleetmill.workspace import materialize


def flag_weight_outliers(trips: DataFrame, factor: float) -> DataFrame:
    """Add ``median_t``, the exact median of the truck's positive weights, and an ``implausible`` flag.

    A trip is flagged if it weighs more than ``factor`` times the median, which unlike the mean is robust to a few
    extreme values. ``trips`` is read several times, so it should be materialized.
    """
    weight = col("toneladas")
    weight_counts = trips.where(weight > 0).groupBy("equipo", "toneladas").count()
    medians = materialize(
        exact_median(weight_counts, ["equipo"], "toneladas", "count").toDF(
            "equipo", "median_t"
        )
    )
    is_outlier = coalesce(
        (weight > 0) & (weight > factor * col("median_t")), lit(False)
    )
    return join_dimension(trips, medians, ["equipo"], spread_by="toneladas").withColumn(
        "implausible", is_outlier
    )


def summarize_outliers_by_month(flagged_df: DataFrame) -> DataFrame:
    """Aggregate outlier trip counts, outlier tonnage and remaining tonnage per truck and month."""
    is_outlier = col("implausible")
    weight = col("toneladas")
    return flagged_df.groupBy(*MONTH_KEY, "median_t").agg(
        count("*").alias("trips"),
        count_if(is_outlier).alias("implausible_trips"),
        total(when(is_outlier, weight)).alias("implausible_toneladas"),
        total(when(~is_outlier, weight)).alias("plausible_toneladas"),
    )
