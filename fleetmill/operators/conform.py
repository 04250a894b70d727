"""Conform raw exports to typed schemas. These are row-level projections; nothing is filtered or shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, substring_index, when

from fleetmill.functions.dates import parse_date, whole_days_between, year_and_month
from fleetmill.functions.numbers import to_number
from fleetmill.functions.periods import repair_year, resolve_period
from fleetmill.functions.text import normalize_class, strip
from fleetmill.operators.corrections import NO_CORRECTIONS, Corrections
from fleetmill.operators.joins import broadcast_if_small, null_safe_join
from fleetmill.operators.roles import resolve_role_columns
from fleetmill.settings import ORDERS, USAGE

RoleOverrides = Mapping[str, str | None]

# Maps each trip measure to its (value column, unit column, target unit).
UNIT_MEASURES = {
    "horas_operacion": ("operacion", "unidad_operacion", "h"),
    "km": ("distancia", "unidad_distancia", "km"),
}


def conform_trips(
    raw: DataFrame,
    keep: Sequence[str] = (),
    roles: RoleOverrides | None = None,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Parse trips into the ``keep`` columns followed by ``equipo``, ``fecha``, ``year``, ``month``, ``toneladas``."""
    text_cols = _role_columns_as_text(
        raw, resolve_role_columns(raw, USAGE, roles, corrections.role_patterns)
    )
    parsed = raw.select(
        *keep,
        corrections.key(text_cols["equipment"]).alias("equipo"),
        parse_date(text_cols["date"], corrections.date_forms).alias("fecha"),
        to_number(text_cols["tonnage"]).alias("toneladas"),
    )
    return parsed.select(
        *keep, "equipo", "fecha", *year_and_month("fecha"), "toneladas"
    )


def conform_orders(
    raw: DataFrame,
    keep: Sequence[str] = (),
    roles: RoleOverrides | None = None,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Parse work orders into ``equipo``, ``clase``, ``inicio``, ``fin``, ``year``, ``month`` and ``dias_om``."""
    role_mapping = resolve_role_columns(raw, ORDERS, roles, corrections.role_patterns)
    has_start_and_end = lit(bool(role_mapping["start"] and role_mapping["end"]))
    return cast_order_columns(
        raw,
        _role_columns_as_text(raw, role_mapping),
        has_start_and_end,
        keep,
        corrections,
    )


def cast_order_columns(
    df: DataFrame,
    text_cols: Mapping[str, Column],
    has_start_and_end: Column,
    keep: Sequence[str],
    corrections: Corrections,
) -> DataFrame:
    """Cast each order role from string. The duration column is used only if the layout has no start or no end."""
    parsed = df.select(
        *keep,
        corrections.key(text_cols["equipment"]).alias("equipo"),
        normalize_class(text_cols["class"]).alias("clase"),
        parse_date(text_cols["start"], corrections.date_forms).alias("inicio"),
        parse_date(text_cols["end"], corrections.date_forms).alias("fin"),
        parse_date(text_cols["date"], corrections.date_forms).alias("_date"),
        text_cols["month"].alias("_month"),
        text_cols["year"].alias("_year"),
        to_number(when(~has_start_and_end, text_cols["duration"])).alias("_duration"),
    )
    period = resolve_period(
        col("_date"), col("_month"), col("_year"), corrections.date_forms
    )
    elapsed_days = whole_days_between(col("inicio"), col("fin")).cast("double")
    return parsed.withColumn("_period", period).select(
        *keep,
        "equipo",
        "clase",
        "inicio",
        "fin",
        repair_year(col("_period.year")).alias("year"),
        "_period.month",
        coalesce("_duration", elapsed_days).alias("dias_om"),
    )


def conform_trips_with_units(
    raw: DataFrame, factors: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform trips, converting operating time to hours and distance to kilometres. Invalid units yield null."""
    source_cols = [
        name
        for value_col, unit_col, _ in UNIT_MEASURES.values()
        for name in (value_col, unit_col)
    ]
    trips = conform_trips(raw, [*keep, *source_cols])
    factors = broadcast_if_small(factors)
    for measure, (value_col, unit_col, base_unit) in UNIT_MEASURES.items():
        unit_factors = factors.where(col("unidad_base") == base_unit).select(
            col("unidad").alias(unit_col), "factor"
        )
        trips = null_safe_join(
            trips.withColumn(unit_col, lower(strip(col(unit_col)))),
            unit_factors,
            [unit_col],
        )
        trips = trips.withColumn(
            measure, to_number(col(value_col)) * col("factor")
        ).drop(value_col, unit_col, "factor")
    return trips


def _role_columns_as_text(
    raw: DataFrame, role_mapping: RoleOverrides
) -> dict[str, Column]:
    """Cast each role's column to string so typed inputs share the parsing rules. Timestamps are truncated to seconds."""
    dtypes = dict(raw.dtypes)

    def cast_to_string(name: str | None) -> Column:
        if name is None:
            return lit(None).cast("string")
        text = col("`" + name.replace("`", "``") + "`").cast("string")
        return (
            substring_index(text, ".", 1)
            if dtypes[name].startswith("timestamp")
            else text
        )

    return {role: cast_to_string(name) for role, name in role_mapping.items()}
