"""Parse spreadsheet rows of any layout into named cells and typed records.

The input has one row per sheet row: ``file_name``, ``kind``, ``sheet_no``, ``row_no`` (1 is the header) and
``cells``. Layouts are stored as data rather than schema, so one query plan handles any number of distinct headers.
Headers are resolved per sheet and then joined to the rows; a file's rows never need to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
)

from fleetmill.functions.headers import (
    normalize_column_names,
    trim_header_row,
    is_filled,
)
from fleetmill.functions.numbers import to_number
from fleetmill.functions.text import null_if_empty
from fleetmill.operators.conform import cast_order_columns
from fleetmill.operators.corrections import NO_CORRECTIONS, Corrections
from fleetmill.operators.joins import join_dimension, salted_join
from fleetmill.operators.roles import ROLE_PATTERNS, ROLES, best_column_for_role
from fleetmill.settings import ORDERS, USAGE
from fleetmill.workspace import block_filter_pushdown, materialize

FILE_KEY = ("file_name", "kind")
SHEET_KEY = (*FILE_KEY, "sheet_no")


def extract_sheet_headers(rows: DataFrame) -> DataFrame:
    """Return the ``header`` cells and normalized column ``names`` of each sheet that has a first row."""
    headers = rows.where(col("row_no") == 1).select(
        *SHEET_KEY, trim_header_row(col("cells")).alias("header")
    )
    return block_filter_pushdown(
        headers.withColumn("names", normalize_column_names(col("header")))
    )


def explode_headers(headers: DataFrame) -> DataFrame:
    """Return one row per header cell, with ``column_no``, ``raw_header`` and ``column_name``."""
    cells = headers.select(
        *SHEET_KEY, posexplode(arrays_zip("header", "names")).alias("index", "cell")
    )
    return cells.select(
        *SHEET_KEY,
        (col("index") + 1).alias("column_no"),
        col("cell.header").alias("raw_header"),
        col("cell.names").alias("column_name"),
    )


def data_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join data rows to ``layouts`` (one row per sheet), keeping those with a non-empty cell within its ``width``."""
    first_filled_position = array_position(transform("cells", is_filled), True)
    return _join_rows_below_header(rows, layouts).where(
        first_filled_position.between(1, col("width"))
    )


def explode_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell under a header, with ``column_no``, ``column_name``, ``value`` and lineage."""
    rows_with_names = _join_rows_below_header(
        rows, extract_sheet_headers(rows).drop("header")
    )
    cells = rows_with_names.select(
        "*", posexplode(F.slice("cells", 1, size("names"))).alias("index", "value")
    )
    return cells.where(is_filled(col("value"))).select(
        *rows.drop("cells").columns,
        (col("index") + 1).alias("column_no"),
        get("names", "index").alias("column_name"),
        "value",
    )


def union_sheets_by_name(rows: DataFrame) -> DataFrame:
    """Union each workbook's sheets by column name, returning one row per data row and workbook column."""
    headers = materialize(extract_sheet_headers(rows))
    first_seen = (
        explode_headers(headers)
        .groupBy(*FILE_KEY, "column_name")
        .agg(F.min(_place()).alias("place"))
    )
    # Each window partition holds only a workbook's distinct column names, regardless of its sheet and row counts.
    union_column_no = row_number().over(Window.partitionBy(*FILE_KEY).orderBy("place"))
    workbook_columns = first_seen.select(
        *FILE_KEY, union_column_no.alias("stacked_no"), "column_name"
    )

    records = data_rows(
        rows, headers.select(*SHEET_KEY, "names", size("names").alias("width"))
    )
    return salted_join(
        records,
        workbook_columns,
        FILE_KEY,
        "inner",
        spread_by="row_no",
        counted_in=rows,
    ).select(
        *rows.drop("cells").columns,
        "stacked_no",
        "column_name",
        _cell_at(array_position("names", col("column_name"))).alias("value"),
    )


def resolve_workbook_roles(headers: DataFrame, corrections: Corrections) -> DataFrame:
    """Return one row per workbook with the best-matching column name for each role across its sheets, or null."""
    return headers.groupBy(*FILE_KEY).agg(
        *(
            best_column_for_role(role, corrections.role_patterns).alias(role)
            for role in ROLES
        )
    )


def build_role_report(
    rows: DataFrame, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Report the ``column_name`` for each ``role`` of every workbook's kind, including workbooks without headers."""
    workbooks = (
        rows.select(*FILE_KEY)
        .distinct()
        .join(
            resolve_workbook_roles(extract_sheet_headers(rows), corrections),
            list(FILE_KEY),
            "left",
        )
    )
    role_maps = (
        when(col("kind") == kind, map_from_arrays(lit(list(roles)), array(*roles)))
        for kind, roles in ROLE_PATTERNS.items()
    )
    return workbooks.select(
        *FILE_KEY, explode(coalesce(*role_maps)).alias("role", "column_name")
    )


def conform_sheets(
    rows: DataFrame, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Conform trips and orders to one typed schema, using each workbook's own role mapping.

    Roles that do not apply to a kind are null, so one projection casts both kinds. Other kinds are filtered out.
    """
    headers = materialize(
        extract_sheet_headers(rows.where(col("kind").isin(*ROLE_PATTERNS)))
    )
    layouts = headers.join(
        resolve_workbook_roles(headers, corrections), list(FILE_KEY)
    ).select(
        *SHEET_KEY,
        size("names").alias("width"),
        (col("start").isNotNull() & col("end").isNotNull()).alias("has_span"),
        *(array_position("names", col(role)).alias(role) for role in ROLES),
    )

    lineage_cols = rows.drop("cells").columns
    raw_values_df = data_rows(rows, layouts).select(
        *lineage_cols, "has_span", *(_cell_at(col(role)).alias(role) for role in ROLES)
    )
    typed_df = cast_order_columns(
        block_filter_pushdown(raw_values_df).withColumn(
            "toneladas", to_number(col("tonnage"))
        ),
        {role: col(role) for role in ROLES},
        col("has_span"),
        keep=[*lineage_cols, "toneladas"],
        corrections=corrections,
    )
    return typed_df.select(
        *lineage_cols, "equipo", "year", "month", "toneladas", "clase", "dias_om"
    )


def split_trips_and_orders(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the output of ``conform_sheets`` and split it into the fact table's two inputs: trips and orders."""
    typed_df = materialize(
        records.drop("file_name", "sheet_no", "sheet_name", "row_no")
    )
    return typed_df.where(col("kind") == USAGE), typed_df.where(col("kind") == ORDERS)


def _join_rows_below_header(rows: DataFrame, sheet_metadata: DataFrame) -> DataFrame:
    data_rows = rows.where(col("row_no") > 1)
    return join_dimension(
        data_rows, materialize(sheet_metadata), SHEET_KEY, "inner", spread_by="row_no"
    )


def _place() -> Column:
    """Return the sort key for a column's position in its workbook: by sheet, then left to right."""
    return struct("sheet_no", "column_no")


def _cell_at(column_no: Column) -> Column:
    """Return the cell at 1-based ``column_no``, or null if it is empty, out of range or the column is missing (0)."""
    return null_if_empty(get("cells", (column_no - 1).cast("int")))
