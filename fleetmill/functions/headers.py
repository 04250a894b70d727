"""Normalize manually entered headers to stable column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_max,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)

from fleetmill.functions.text import WHITESPACE_PATTERN, fold_accents, strip


def is_filled(cell: Column) -> Column:
    """Return true if the cell is neither null nor ''. Whitespace-only cells count as filled."""
    return coalesce(cell != "", lit(False))


def trim_header_row(cells: Column) -> Column:
    """Remove trailing empty cells from a header row."""
    width = array_max(
        transform(cells, lambda cell, index: when(is_filled(cell), index + 1))
    )
    return F.slice(cells, 1, coalesce(width, lit(0)))


def normalize_column_names(header: Column) -> Column:
    """One distinct name per header cell: 'Peso Neto (Tn)' gives 'peso_neto_tn'.

    A cell with no usable character is named after its position, and a repeated name gets '_2', '_3' and so on.
    """
    return aggregate(
        transform(header, _normalize_column_name),
        array().cast("array<string>"),
        lambda acc, name: array_append(acc, _make_unique_name(name, acc)),
    )


def _normalize_column_name(cell: Column, index: Column) -> Column:
    snake_cased = regexp_replace(
        lower(strip(fold_accents(cell))), f"{WHITESPACE_PATTERN}+", "_"
    )
    name = regexp_replace(coalesce(snake_cased, lit("")), "[^a-z0-9_]", "")
    return regexp_replace(
        name, lit(r"\A\z"), concat(lit("col_"), (index + 1).cast("string"))
    )


def _make_unique_name(name: Column, used_names: Column) -> Column:
    suffixes = sequence(lit(2), size(used_names) + 1)
    candidates = transform(
        suffixes, lambda suffix: concat_ws("_", name, suffix.cast("string"))
    )
    return when(
        array_contains(used_names, name), array_except(candidates, used_names)[0]
    ).otherwise(name)
