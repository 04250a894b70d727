"""Map export columns to semantic roles such as equipment, date and tonnage."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    when,
)

from fleetmill.functions.headers import normalize_column_names
from fleetmill.settings import ORDERS, USAGE

RolePatterns = Mapping[str, Mapping[str, tuple[str, ...]]]

# Regular expressions for each export kind and role, in priority order. They are searched for in normalized
# column names; if several columns match a pattern, the leftmost is used.
ROLE_PATTERNS = {
    USAGE: {
        "equipment": ("tractor", "tractomula", "equipo"),
        "date": ("fecha_de_movimiento", "fecha_movimiento", "fecha", "periodo", "dia"),
        "tonnage": ("peso_neto", "tonelada", "tn", "tm", "peso", "produccion", "carga"),
    },
    ORDERS: {
        "equipment": ("equipo", "tractor", "tractomula"),
        "date": ("fecha|_date$",),
        "month": ("^month$", "mes"),
        "year": ("ano", "anio", "year"),
        "class": ("clase",),
        "start": ("fecha_inicio", "inicio", "fecha_creacion"),
        "end": ("fecha_fin", "fin", "fecha_cierre"),
        "duration": ("dias_om", "dias", "duracion", "tiempo"),
    },
}
ROLES = tuple(dict.fromkeys(role for roles in ROLE_PATTERNS.values() for role in roles))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize a DataFrame's column names using the same rules as for sheet headers."""
    names = df.columns
    if len(set(names)) == len(names) and all(
        re.fullmatch("[a-z0-9_]+", name) for name in names
    ):
        return df
    return df.toDF(
        *df.sparkSession.range(1).select(normalize_column_names(lit(names))).first()[0]
    )


def resolve_role_columns(
    df: DataFrame,
    kind: str,
    overrides: Mapping[str, str | None] | None = None,
    role_patterns: RolePatterns = ROLE_PATTERNS,
) -> dict[str, str | None]:
    """Map each role of ``kind`` to a column of ``df``, or None. Use ``overrides`` for misleading headers."""
    unknown_roles = set(overrides or ()) - set(ROLE_PATTERNS[kind])
    if unknown_roles:
        raise ValueError(
            f"An export of kind {kind!r} has no roles {sorted(unknown_roles)}"
        )
    original_names = dict(zip(normalize_columns(df).columns, df.columns))
    role_columns = {
        role: next(
            (
                original_names[name]
                for pattern in patterns
                for name in original_names
                if re.search(pattern, name)
            ),
            None,
        )
        for role, patterns in role_patterns[kind].items()
    }
    return role_columns | dict(overrides or {})


def best_column_for_role(
    role: str, role_patterns: RolePatterns = ROLE_PATTERNS
) -> Column:
    """Build an aggregate version of ``resolve_role_columns`` for one role.

    Each input row must hold a sheet's ``kind``, ``sheet_no`` and ``names``.
    """
    # With one name per line, the first line that matches a pattern is the leftmost matching column.
    name_lines = array_join("names", "\n")

    def build_candidate(kind: str, priority: int, pattern: str) -> Column:
        name = regexp_extract(name_lines, f"(?m)^.*(?:{pattern}).*", 0)
        sort_key = struct(
            lit(priority).alias("priority"), "sheet_no", name.alias("name")
        )
        return when(
            (col("kind") == kind) & name_lines.rlike(f"(?m){pattern}"), sort_key
        )

    candidates = [
        build_candidate(kind, priority, pattern)
        for kind, roles in role_patterns.items()
        for priority, pattern in enumerate(roles.get(role, ()))
    ]
    return (
        F.min(coalesce(*candidates))["name"] if candidates else lit(None).cast("string")
    )
