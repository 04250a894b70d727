"""Extract jobs: ingest workbooks, CSV files and uploaded sheets into landing tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetmill.operators import sheets
from fleetmill.operators.corrections import NO_CORRECTIONS, Corrections
from fleetmill.sources.csv_exports import read_csv_rows
from fleetmill.sources.folders import FileSource, unpack_files
from fleetmill.sources.store import TableStore
from fleetmill.sources.tables import read_table
from fleetmill.sources.workbooks import read_workbooks
from fleetmill.workspace import materialize, scratch_dir


@contextmanager
def unpacked(archive: DataFrame) -> Iterator[str]:
    """Unpack an archive table's files into a temporary drop directory that lasts for the ``with`` block."""
    with scratch_dir(archive.sparkSession, "drop") as drop_dir:
        unpack_files(archive, drop_dir)
        yield drop_dir


def land_workbooks(drop_dir: str, store: TableStore) -> DataFrame:
    """Write the cells of all readable sheets in a drop directory, along with the rejects, and return the cells."""
    batch = read_workbooks(FileSource(store.spark, drop_dir).read())
    store.publish(
        {"workbook_cells": sheets.explode_cells(batch.rows), "rejects": batch.rejects}
    )
    return store.read("workbook_cells")


def validate_workbooks(drop_dir: str, store: TableStore) -> DataFrame:
    """Write the rejects from a drop directory, and return each sheet's validation status and record count."""
    batch = read_workbooks(FileSource(store.spark, drop_dir).read())
    store.publish({"rejects": batch.rejects})
    return batch.record_counts()


def land_csv(drop_dir: str, store: TableStore) -> DataFrame:
    """Write and return the cells of all CSV files in a drop directory. Each file is parsed with its own header."""
    cells = sheets.explode_cells(
        materialize(read_csv_rows(FileSource(store.spark, drop_dir)))
    )
    store.publish({"csv_cells": _to_csv_layout(cells)})
    return store.read("csv_cells")


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest every non-empty cell of the archived workbooks as a string, with its file, sheet, row and column."""
    with unpacked(read_table(spark, data_dir, "workbook_files")) as drop_dir:
        return land_workbooks(drop_dir, TableStore(spark, output_dir))


def ingest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the validation status and record count of every archived workbook and sheet."""
    with unpacked(read_table(spark, data_dir, "workbook_files")) as drop_dir:
        validation_results = validate_workbooks(drop_dir, TableStore(spark, output_dir))
    return validation_results.select(
        "file_name", "sheet_no", "sheet_name", "status", "data_rows", "reason"
    )


def ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest every non-empty field of the archived CSV files as a string, with its file, record and column."""
    with unpacked(read_table(spark, data_dir, "csv_files")) as drop_dir:
        return land_csv(drop_dir, TableStore(spark, output_dir))


def conform_csv(
    spark: SparkSession, data_dir: str, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Conform archived CSV files with varying headers to a single typed schema for trips and orders."""
    with unpacked(read_table(spark, data_dir, "csv_files")) as drop_dir:
        rows = materialize(read_csv_rows(FileSource(spark, drop_dir)))
    return _to_csv_layout(sheets.conform_sheets(rows, corrections))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each header cell of the uploaded sheets to a stable column name."""
    return sheets.explode_headers(
        sheets.extract_sheet_headers(read_table(spark, data_dir, "sheet_rows"))
    ).drop("kind")


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sheets of each uploaded workbook by column name, returning one row per record and column."""
    return sheets.union_sheets_by_name(read_table(spark, data_dir, "sheet_rows")).drop(
        "kind"
    )


def conform_columns(
    spark: SparkSession, data_dir: str, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Report which column of each uploaded workbook maps to each role, such as truck, date or tonnage."""
    return sheets.build_role_report(
        read_table(spark, data_dir, "sheet_rows"), corrections
    )


def conform_sheets(
    spark: SparkSession, data_dir: str, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Conform uploaded sheets with varying layouts to a single typed schema for trips and orders."""
    return sheets.conform_sheets(
        read_table(spark, data_dir, "sheet_rows").drop("sheet_name"), corrections
    )


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each truck-month back to the uploaded files, sheets and rows that contribute to it."""
    records = sheets.conform_sheets(read_table(spark, data_dir, "sheet_rows"))
    return records.groupBy(
        "equipo", "year", "month", "kind", "file_name", "sheet_no", "sheet_name"
    ).agg(
        count("*").alias("n_rows"),
        F.min("row_no").alias("first_row"),
        F.max("row_no").alias("last_row"),
    )


def _to_csv_layout(rows: DataFrame) -> DataFrame:
    """Drop ``sheet_no``, as CSV files have no sheets, and convert ``row_no`` to a ``record_no`` excluding the header."""
    return (
        rows.drop("sheet_no")
        .withColumn("row_no", col("row_no") - 1)
        .withColumnRenamed("row_no", "record_no")
    )
