"""Feature matrix construction, scaling and class weights. All statistics come from training rows only."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    size,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from fleetmill.functions.dates import calendar_months_between
from fleetmill.functions.text import normalize_class
from fleetmill.model.splits import get_train_rows
from fleetmill.operators.facts import (
    aggregate_entries,
    clean_months,
    ledger_to_measures,
    build_order_entries,
    build_trip_entries,
)
from fleetmill.operators.joins import null_safe_join
from fleetmill.operators.panel import LABEL, LAGGED_MEASURES, build_panel, lag_name

LAG_FEATURES = tuple(map(lag_name, LAGGED_MEASURES))
FEATURES = (*LAG_FEATURES, "toneladas_total")
CONDITION_FEATURES = ("rain_share", "unpaved_share", "age_months")

# Weather and route codes that indicate harsh operating conditions.
RAIN = "LLUVIA"
UNPAVED = "DESTAPADA"


def feature_matrix(
    panel_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Cast the panel's feature columns to double, filling nulls with 0."""
    return panel_df.withColumns(
        {name: zeroifnull(name).cast("double") for name in features}
    )


def divisor(feature: str) -> Column:
    """Aggregate a feature to its population standard deviation, or 1 if it is constant or there are no rows."""
    stddev = stddev_pop(feature)
    is_usable = (F.min(feature) < F.max(feature)) & (stddev > 0) & (stddev < math.inf)
    return when(is_usable, stddev).otherwise(1.0).alias(feature)


def compute_feature_divisors(
    train_df: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, float]:
    return (
        feature_matrix(train_df, features).agg(*map(divisor, features)).first().asDict()
    )


def scale_features(
    split_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Scale all rows by divisors fitted on the training rows. Features are not centered, so 0 stays 0."""
    divisors = compute_feature_divisors(get_train_rows(split_df), features)
    return feature_matrix(split_df, features).withColumns(
        {name: col(name) / divisors[name] for name in features}
    )


def class_weights(train_df: DataFrame) -> DataFrame:
    """Return one row per label with its balanced class ``weight`` and whether both classes are present."""
    counts_df = train_df.groupBy(LABEL).agg(count("*").alias("n_rows"))
    totals_df = counts_df.agg(
        collect_list(struct(LABEL, "n_rows")).alias("labels"),
        F.sum("n_rows").alias("total"),
    )
    return totals_df.select("*", inline("labels")).select(
        LABEL,
        "n_rows",
        (col("total") / (col("n_rows") * size("labels"))).alias("weight"),
        (size("labels") == 2).alias("trainable"),
    )


def check_trainability(train_df: DataFrame) -> DataFrame:
    """Return one row with the row count, the positive label count, and whether both classes are present."""
    row_count = count("*")
    corrective_count = count_if(col(LABEL) == 1)
    is_trainable = (corrective_count > 0) & (corrective_count < row_count)
    return train_df.agg(
        row_count.alias("train_rows"),
        corrective_count.alias("corrective_rows"),
        is_trainable.alias("trainable"),
    )


def build_panel_with_conditions(
    trips_df: DataFrame, orders_df: DataFrame, trucks_df: DataFrame
) -> DataFrame:
    """Build the clean panel with monthly shares of rainy and unpaved trips, and the truck's age in months.

    ``trips_df`` must include ``clima`` and ``tipo_ruta``. They are counted in the pass that builds the fact table.
    """
    conditions = {
        "rainy": normalize_class(col("clima")) == RAIN,
        "unpaved": normalize_class(col("tipo_ruta")) == UNPAVED,
    }
    flagged_trips_df = trips_df.withColumns(
        {name: condition.cast("int") for name, condition in conditions.items()}
    )
    entries_df = build_trip_entries(
        flagged_trips_df, also=list(conditions)
    ).unionByName(build_order_entries(orders_df), allowMissingColumns=True)
    monthly_df = null_safe_join(
        clean_months(ledger_to_measures(aggregate_entries(entries_df))),
        trucks_df.select("equipo", "fecha_alta"),
        ["equipo"],
    )
    age_months = calendar_months_between(col("fecha_alta"), col("periodo"))
    enriched_df = monthly_df.withColumns(
        {
            "rain_share": zeroifnull("rainy") / col("dias_registros"),
            "unpaved_share": zeroifnull("unpaved") / col("dias_registros"),
            "age_months": when(age_months >= 0, age_months),
        }
    )
    return build_panel(enriched_df.drop(*conditions, "fecha_alta"))
