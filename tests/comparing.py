"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmill.plans.sql import load_statement
from fleetmill.sources.tables import SCHEMAS
from tests.building import session_settings

# Selects every non-empty data cell in sheet_rows that has a column header.
NON_EMPTY_CELLS_SQL = f"""
    SELECT file_name, kind, sheet_no, sheet_name, row_no, column_no, column_name, cells[column_no] AS value
    FROM sheet_rows JOIN ({load_statement("normalize_headers")}) USING (file_name, sheet_no)
    WHERE row_no > 1 AND cells[column_no] <> ''
"""


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    explain_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with session_settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Doubles use a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    actual = result_df.toArrow()
    expected = run_sql(load_statement(query_name), data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(rows_of(actual), rows_of(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot pair the wrong rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [value is None for value in row],
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    )
