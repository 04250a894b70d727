"""The current state of each work order, used as the input to all reliability indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from fleetmill.functions.dates import hours_between
from fleetmill.functions.equipment import has_equipment_key
from fleetmill.functions.numbers import to_number
from fleetmill.functions.text import standard_code
from fleetmill.operators.conform import conform_orders
from fleetmill.operators.dedupe import get_latest_versions
from fleetmill.settings import CORRECTIVE, PLAUSIBLE_YEARS, PREVENTIVE, YearRange

CODE_COLUMNS = ("tipo_averia", "componente", "centro_trabajo")


def is_corrective() -> Column:
    return col("clase").eqNullSafe(CORRECTIVE)


def is_preventive() -> Column:
    return col("clase").eqNullSafe(PREVENTIVE)


def null_if_implausible(
    timestamp_col: str, years: YearRange = PLAUSIBLE_YEARS
) -> Column:
    """Replace timestamps outside ``years``, such as the placeholder years 1900 or 2201, with null."""
    return when(years.holds(year(timestamp_col)), col(timestamp_col))


def parse_order_versions(
    raw_df: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Parse every exported order version: standardize codes, convert the cost and null out implausible dates."""
    typed_df = conform_orders(
        raw_df, keep=["orden", "loaded_at", "costo", *CODE_COLUMNS, "orden_superior"]
    )
    return typed_df.withColumns(
        {
            "inicio": null_if_implausible("inicio", years),
            "fin": null_if_implausible("fin", years),
            "costo": to_number(col("costo")),
            **{name: standard_code(col(name)) for name in CODE_COLUMNS},
        }
    )


def latest_orders(raw_df: DataFrame, years: YearRange = PLAUSIBLE_YEARS) -> DataFrame:
    """Return the latest version of each order, with its duration (``horas``) and a failure flag (``falla``).

    A failure is a corrective order that has an equipment key and a start time.
    """
    duration_hours = when(
        col("fin") >= col("inicio"), hours_between(col("inicio"), col("fin"))
    )
    is_failure = is_corrective() & col("inicio").isNotNull() & has_equipment_key()
    return get_latest_versions(parse_order_versions(raw_df, years), ["orden"]).select(
        "orden",
        "equipo",
        "clase",
        "year",
        "month",
        "inicio",
        "fin",
        duration_hours.alias("horas"),
        "costo",
        *CODE_COLUMNS,
        "orden_superior",
        is_failure.alias("falla"),
    )
