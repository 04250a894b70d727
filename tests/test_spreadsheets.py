"""Tests for writing tables as workbooks and reading them back. The edge-case strings are synthetic."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from fleetmill.sources import xlsx
from fleetmill.sources.spreadsheets import (
    ExportedWorkbook,
    rows_to_xml,
    write_spreadsheets,
)
from tests.comparing import get_query_plan


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> bytes:
    strings = [
        "",
        None,
        " a\t",
        "x\r\ny",
        "<c><v>1</v></c></row>",
        "&lt;]]>",
        "\x01_x0041__x000D_",
        "%s",
        "caña",
    ]
    rows = [(text, 2**62 + 1, 1e-7, date(2017, 10, 15)) for text in strings] + [
        (None, -3, 30.0, None)
    ]
    output_dir = tmp_path_factory.mktemp("written")
    write_spreadsheets(
        spark.createDataFrame(rows, "z string, y long, x double, v date").coalesce(1),
        output_dir,
    )
    return next(output_dir.glob("*.xlsx")).read_bytes()


def read_first_sheet_rows(workbook: xlsx.Workbook) -> list:
    workbook.check(workbook.sheets[0][1])
    return list(workbook.rows(workbook.sheets[0][1]))


def replace_in_workbook(content: bytes, old: bytes, new: bytes) -> bytes:
    source = zipfile.ZipFile(io.BytesIO(content))
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w") as archive:
        for name in source.namelist():
            archive.writestr(name, source.read(name).replace(old, new))
    return target.getvalue()


def test_exported_sheet_fast_path_matches_xml_parser(written):
    expected = read_first_sheet_rows(xlsx.Workbook(written))
    with patch.object(xlsx.Workbook, "rows", side_effect=AssertionError):
        assert read_first_sheet_rows(ExportedWorkbook(written)) == expected


def test_reads_edited_sheet_and_rejects_corrupt_sheet(written):
    with_formula = replace_in_workbook(
        written, b"<c><v>-3</v>", b'<c r="B11"><f>2+2</f><v>4</v>'
    )
    assert read_first_sheet_rows(ExportedWorkbook(with_formula))[-1] == (
        11,
        [None, "4", "30", None],
    )
    for old, new in (
        (b"-3</v>", b"-3"),
        (b"&amp;", b"& "),
        ("ñ".encode(), b"\xf1"),
        (b"</worksheet>", b""),
    ):
        with pytest.raises(xlsx.CORRUPT_FILE_ERRORS):
            read_first_sheet_rows(
                ExportedWorkbook(replace_in_workbook(written, old, new))
            )


def test_wide_table_codegen_methods_stay_within_jit_size_limit(spark):
    wide_df = spark.range(1).select(
        *((col("id") / number).alias(f"c{number}") for number in range(1, 30))
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(rows_to_xml(wide_df), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) <= 8000
