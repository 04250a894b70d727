"""A star schema of work orders for dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    month,
    year,
)

from fleetmill.functions.dates import day_sequence
from fleetmill.operators.joins import null_safe_join, join_dimension
from fleetmill.operators.ordering import add_row_numbers
from fleetmill.workspace import materialize, run_concurrently

FACT_TABLE = "fct_ordenes"
UNKNOWN_MEMBER_ID = 0

# Maps each dimension table to its surrogate key and its natural key column in the orders.
DIMENSIONS = {
    "dim_vehiculo": ("vehicle_id", "equipo"),
    "dim_componente": ("component_id", "componente"),
    "dim_centro_trabajo": ("centre_id", "centro_trabajo"),
    "dim_fecha": ("date_id", "day"),
}
SURROGATE_KEYS = tuple(key for key, _ in DIMENSIONS.values())
MEASURES = ("clase", "falla", "horas", "costo")


def build_star_schema(orders: DataFrame, trucks: DataFrame) -> dict[str, DataFrame]:
    """Build the order fact table and its four dimensions. In each dimension, id 0 is the unknown member."""
    day = col("inicio").cast("date").alias("day")
    orders = materialize(
        orders.select("orden", "equipo", "componente", "centro_trabajo", day, *MEASURES)
    )

    dimension_keys = [
        DIMENSIONS[name]
        for name in ("dim_vehiculo", "dim_componente", "dim_centro_trabajo")
    ]
    vehicles, components, centres = run_concurrently(
        orders.sparkSession,
        lambda keys: _build_dimension(orders, *keys),
        dimension_keys,
    )
    fact_df = orders.withColumn("date_id", _date_id())
    for dimension_df, (_, natural_key) in zip(
        (vehicles, components, centres), dimension_keys
    ):
        fact_df = join_dimension(
            fact_df, dimension_df, [natural_key], spread_by="orden", counted_in=orders
        )

    return {
        FACT_TABLE: fact_df.select("orden", *SURROGATE_KEYS, *MEASURES),
        "dim_vehiculo": null_safe_join(
            vehicles, trucks.drop("master_rows"), ["equipo"]
        ),
        "dim_componente": components,
        "dim_centro_trabajo": centres,
        "dim_fecha": _build_date_dimension(orders),
    }


def count_orphan_keys(tables: Mapping[str, DataFrame]) -> int:
    """Count the distinct foreign keys in the fact table that have no matching dimension row."""
    orphan_dfs = (
        tables[FACT_TABLE].select(key).distinct().join(tables[name], key, "left_anti")
        for name, (key, _) in DIMENSIONS.items()
    )
    return reduce(DataFrame.union, orphan_dfs).count()


def join_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the fact table by joining in its dimension attributes."""
    joined_df = tables[FACT_TABLE]
    for name, (key, _) in DIMENSIONS.items():
        joined_df = join_dimension(
            joined_df,
            tables[name],
            [key],
            "inner",
            spread_by="orden",
            counted_in=tables[FACT_TABLE],
        )
    return joined_df.select(
        "orden",
        *SURROGATE_KEYS,
        "equipo",
        "modelo",
        "componente",
        "centro_trabajo",
        "day",
        *MEASURES,
    )


def _build_dimension(
    orders: DataFrame, surrogate_key: str, natural_key: str
) -> DataFrame:
    """Assign surrogate keys to the sorted distinct values. The unknown member ('' for trucks, else null) is first."""
    unknown_member = orders.sparkSession.range(0, 1, 1, 1).select(
        lit("" if natural_key == "equipo" else None).alias(natural_key)
    )
    members = orders.select(natural_key).unionByName(unknown_member).distinct()
    return add_row_numbers(
        members, [natural_key], surrogate_key, start=UNKNOWN_MEMBER_ID
    ).select(surrogate_key, natural_key)


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension: the unknown member, then every day from the first to the last order start."""
    days = concat(
        array(lit(None)), coalesce(day_sequence(col("first"), col("last")), array())
    )
    days_df = orders.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    ).select(explode(days).alias("day"))
    return days_df.select(
        _date_id().alias("date_id"),
        "day",
        year("day").alias("year"),
        month("day").alias("month"),
    )


def _date_id() -> Column:
    """Encode ``day`` as a YYYYMMDD integer, so the fact table can derive its date key without a join."""
    return coalesce(
        year("day") * 10000 + month("day") * 100 + F.day("day"), lit(UNKNOWN_MEMBER_ID)
    ).cast("long")
