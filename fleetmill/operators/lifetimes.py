"""Survival analysis of component lifetimes: Kaplan-Meier curves and Weibull fits."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    floor,
    log,
    product,
    rint,
    when,
    zeroifnull,
)

from fleetmill.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from fleetmill.operators.joins import join_dimension
from fleetmill.operators.ordering import SortedGroups, first_after
from fleetmill.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bins about 6% wide with nine moments each approximate the likelihood to 14 digits for any shape parameter.
_BINS_PER_LOG_UNIT = 16
_NUM_MOMENTS = 9
_BISECTION_ITERATIONS = 60


def component_spells(orders: DataFrame) -> DataFrame:
    """Compute the ``seconds`` between consecutive failures of each truck and component.

    The last lifetime of each is right-censored (``failed`` is false) at the latest failure in the fleet.
    """
    failures = orders.where("falla and componente is not null").select(
        "equipo", "componente", "inicio", "orden"
    )
    timeline = SortedGroups(failures, ["equipo", "componente"], ["inicio", "orden"])
    observation_end = timeline.rows.agg(F.max("inicio")).scalar()
    return timeline.scan(next_start=first_after(col("inicio"))).rows.select(
        "componente",
        seconds_between(col("inicio"), coalesce("next_start", observation_end)).alias(
            "seconds"
        ),
        col("next_start").isNotNull().alias("failed"),
    )


def survival_curve(lifetimes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate per component at each observed time to failure, in whole days."""
    days = floor(col("seconds") / SECONDS_PER_DAY).cast("int").alias("days")
    event_counts = lifetimes.groupBy("componente", days).agg(
        count("*").alias("ended"), count_if("failed").alias("failures")
    )
    # Each window partition is bounded to one row per day in the plausible year range.
    by_component = Window.partitionBy("componente")
    at_risk = event_counts.withColumn(
        "at_risk", F.sum("ended").over(by_component.orderBy(desc("days")))
    )
    survival = product(1 - col("failures") / col("at_risk")).over(
        by_component.orderBy("days")
    )
    return at_risk.where("failures > 0").select(
        "componente", "days", "at_risk", "failures", survival.alias("survival")
    )


def fit_weibull(lifetimes: DataFrame, horizon_hours: int = 720) -> DataFrame:
    """Fit the Weibull ``shape`` and ``scale_hours`` per component by maximum likelihood, with right-censoring.

    A shape below 1 indicates early failures, such as bad repairs, and one above 1 indicates wear-out. With
    ``v = ln(longest lifetime / lifetime)``, the likelihood depends on the lifetimes only through the sums of
    ``exp(-shape * v)`` and ``v * exp(-shape * v)``. Spark aggregates each component into a few hundred bins of ``v``
    with the Taylor moments of those sums, so solving for the shape never rescans the lifetimes.
    """
    positive_lifetimes = materialize(lifetimes.where("seconds > 0"))
    failed_seconds = when(col("failed"), col("seconds"))
    components = materialize(
        positive_lifetimes.groupBy("componente").agg(
            count_if("failed").alias("failures"),
            count_if(~col("failed")).alias("censored"),
            F.max("seconds").alias("longest"),
            (F.min(failed_seconds) < F.max(failed_seconds)).alias("can_fit"),
        )
    )

    v, centre = col("v"), col("centre")
    bins = (
        join_dimension(
            positive_lifetimes,
            components.where("can_fit"),
            ["componente"],
            "inner",
            spread_by="seconds",
        )
        .withColumn("v", log(col("longest") / col("seconds")))
        .withColumn(
            "centre",
            zeroifnull(exp(rint(log(v) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT)),
        )
        .groupBy("componente", "centre")
        .agg(
            count_if("failed").alias("failures"),
            F.sum(when(col("failed"), v).otherwise(0.0)).alias("failed_v"),
            array(
                *(F.sum((v - centre) ** order) for order in range(_NUM_MOMENTS + 1))
            ).alias("moments"),
        )
    )
    fits = bins.groupBy("componente").applyInPandas(
        _maximize_likelihood, "componente string, shape double, ratio double"
    )

    scale = col("ratio") * col("longest") / SECONDS_PER_HOUR
    return components.join(fits, "componente", "left").select(
        "componente",
        "failures",
        "censored",
        "shape",
        scale.alias("scale_hours"),
        exp(-((horizon_hours / scale) ** col("shape"))).alias(
            f"reliability_{horizon_hours}h"
        ),
    )


def _maximize_likelihood(bins: pd.DataFrame) -> pd.DataFrame:
    """Estimate one component's shape and scale from its bins. The scale is a ratio to the longest lifetime."""
    centres = bins["centre"].to_numpy()
    moments = np.stack(bins["moments"].to_list())
    failures = bins["failures"].sum()
    mean_failed_v = bins["failed_v"].sum() / failures

    def compute_exp_sums(shape: float) -> tuple[float, float]:
        taylor_coeffs = np.array(
            [(-shape) ** order / math.factorial(order) for order in range(_NUM_MOMENTS)]
        )
        weights = np.exp(-shape * centres)
        bin_sums = weights * (moments[:, :-1] @ taylor_coeffs)
        offset_sums = weights * (moments[:, 1:] @ taylor_coeffs)
        return bin_sums.sum(), (centres * bin_sums + offset_sums).sum()

    def is_below_root(shape: float) -> bool:
        exp_sum, weighted_sum = compute_exp_sums(shape)
        return 1 / shape + weighted_sum / exp_sum > mean_failed_v

    # The profile log-likelihood has a decreasing derivative, so bracket its unique root by doubling, then bisect.
    low = 1 / mean_failed_v
    while is_below_root(2 * low):
        low *= 2
    high = 2 * low
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (mid, high) if is_below_root(mid) else (low, mid)
    scale_ratio = (compute_exp_sums(low)[0] / failures) ** (1 / low)
    return pd.DataFrame(
        {"componente": bins["componente"][:1], "shape": low, "ratio": scale_ratio}
    )
