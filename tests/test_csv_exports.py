"""Tests for the CSV reader, checked against Python's csv module. The malformed inputs are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import random

import pyarrow.parquet as pq
import pytest

from fleetmill.plans import extract
from fleetmill.plans.sql import load_statement
from fleetmill.sources.csv_exports import MAX_WHOLE_FILE_BYTES, read_csv_rows
from fleetmill.sources.folders import FileSource
from tests.building import session_settings, write_tables
from tests.comparing import NON_EMPTY_CELLS_SQL, assert_same_rows, rows_of, run_sql

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
PARAMETRIZE_READ_MODES = pytest.mark.parametrize(
    "whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 0], ids=["whole", "split"]
)


def parse_csv_records(content: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(content.removeprefix(BOM), newline=""))
        if record
    ]


@PARAMETRIZE_READ_MODES
def test_matches_python_csv_reader_on_random_input(
    spark, tmp_path, many_slices, whole_file_bytes
):
    rng = random.Random(4)
    tokens = ["a", "ñ", " ", ",", ",", '"', '"', '""', "\n", "\n", "\r\n"]
    sizes = [*(rng.randrange(25) for _ in range(150)), 20_000]
    file_contents = {
        f"file {index}+.csv": rng.choice(["", BOM])
        + "".join(rng.choices(tokens, k=size))
        for index, size in enumerate(sizes)
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "50",
    }
    with session_settings(spark, small_split_conf):
        actual = (
            read_csv_rows(FileSource(spark, tmp_path, "usage"), whole_file_bytes)
            .drop("kind", "sheet_no")
            .collect()
        )
    expected = [
        (name, *record)
        for name, text in file_contents.items()
        for record in enumerate(parse_csv_records(text), 1)
    ]
    assert_same_rows(actual, expected)


@PARAMETRIZE_READ_MODES
def test_preserves_bare_carriage_returns_and_long_fields(
    spark, tmp_path, whole_file_bytes
):
    (tmp_path / "a.csv").write_bytes(b'a\rb,c\r\r\n"' + b'x""\n' * 30_000 + b'"\nd\r')
    actual = (
        read_csv_rows(FileSource(spark, tmp_path, "usage"), whole_file_bytes)
        .select("row_no", "cells")
        .collect()
    )
    assert dict(actual) == {1: ["a\rb", "c\r"], 2: ['x"\n' * 30_000], 3: ["d\r"]}


@PARAMETRIZE_READ_MODES
def test_reads_compressed_files_regardless_of_size(spark, tmp_path, whole_file_bytes):
    text = f'{BOM}a,b\r\n\r\n"1\n2",ñ\r\n3,4'
    for name, compress in {
        "a.csv": bytes,
        "a.csv.gz": gzip.compress,
        "a.csv.bz2": bz2.compress,
    }.items():
        (tmp_path / name).write_bytes(compress(text.encode()))
    actual = (
        read_csv_rows(FileSource(spark, tmp_path, "usage"), whole_file_bytes)
        .select("row_no", "cells")
        .collect()
    )
    assert_same_rows(actual, [*enumerate(parse_csv_records(text), 1)] * 3)


def test_reads_archived_content_as_plain_text_regardless_of_extension(spark, data_dir):
    input_dir = data_dir(
        csv_files=[{"file_name": "a.csv.gz", "kind": "usage", "content": "x\n1"}]
    )
    assert extract.ingest_csv(spark, input_dir).collect() == [
        ("a.csv.gz", "usage", 1, 1, "x", "1")
    ]


@pytest.fixture(scope="module")
def sample_as_sheet_rows(sample_dir, tmp_path_factory):
    rows = [
        {**file, "sheet_no": 1, "sheet_name": "", "row_no": row_no, "cells": cells}
        for file in pq.read_table(f"{sample_dir}/csv_files.parquet").to_pylist()
        for row_no, cells in enumerate(parse_csv_records(file["content"]), 1)
    ]
    return write_tables(tmp_path_factory.mktemp("parsed"), sheet_rows=rows)


def test_ingest_csv_matches_reference_sql_on_sample_data(
    spark, sample_dir, sample_as_sheet_rows
):
    sql = f"SELECT file_name, kind, row_no - 1, column_no, column_name, value FROM ({NON_EMPTY_CELLS_SQL})"
    assert_same_rows(
        rows_of(extract.ingest_csv(spark, sample_dir)),
        rows_of(run_sql(sql, sample_as_sheet_rows)),
    )


def test_conform_csv_matches_reference_sql_on_sample_data(
    spark, sample_dir, sample_as_sheet_rows
):
    sql = f"SELECT * EXCLUDE (sheet_no) REPLACE (row_no - 1 AS row_no) FROM ({load_statement('conform_sheets')})"
    assert_same_rows(
        rows_of(extract.conform_csv(spark, sample_dir)),
        rows_of(run_sql(sql, sample_as_sheet_rows)),
    )
