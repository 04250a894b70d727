"""Tests for reading workbooks. All files built here, including the corrupt ones, are synthetic."""

from __future__ import annotations

import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase, digits

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from fleetmill.plans import extract, publishing, streams
from fleetmill.plans.sql import load_statement
from fleetmill.sources import xlsx
from fleetmill.sources.folders import FileSource
from fleetmill.sources.store import TableStore
from fleetmill.sources.workbooks import MAX_WORKBOOK_BYTES, decode_files, read_workbooks
from tests.building import make_raw_df, make_sheet_xml, make_workbook, write_tables
from tests.comparing import (
    NON_EMPTY_CELLS_SQL,
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    rows_of,
    run_sql,
)

STYLES_XML = """
    <numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
    <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;\\m"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
SHARED_STRINGS_XML = "<si><t> a &amp; b </t></si><si><r><t>ca</t></r><r><rPr><b/></rPr><t>ña</t></r><rPh><t>guide</t></rPh></si>"
COLUMN_LETTERS = [
    prefix + letter for prefix in ("", "A", "B") for letter in ascii_uppercase
]
VALID_SHEET_XML = make_sheet_xml(["Tractor", "Peso"], ["101", "30"])


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('<c t="s"><v>0</v></c>', " a & b "),
        ('<c t="s"><v>1</v></c>', "caña"),
        ('<c t="s"><v>7</v></c>', None),
        ('<c t="inlineStr"><is><t>x_x000D_y</t></is></c>', "x\ry"),
        ('<c t="str"><f>A1</f><v>1.0</v></c>', "1.0"),
        ("<c><f>1+1</f><v>2.0</v></c>", "2"),
        ("<c><f>1+1</f></c>", None),
        ("<c><v>31.359999999999999</v></c>", "31.36"),
        ("<c><v>1E-7</v></c>", "0.0000001"),
        ("<c><v>1E22</v></c>", "1" + "0" * 22),
        ('<c t="b"><v>0</v></c>', "FALSE"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c t="d"><v>2021-04-03T07:05:00Z</v></c>', "2021-04-03 07:05:00"),
        ('<c s="1"><v>44289</v></c>', "2021-04-03 00:00:00"),
        ('<c s="2"><v>44289.999999</v></c>', "2021-04-04 00:00:00"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="1"><v>61</v></c>', "1900-03-01 00:00:00"),
        ('<c s="1"><v>1E9</v></c>', "1000000000"),
        ('<c s="3"><v>44289</v></c>', "44289"),
    ],
)
def test_parses_cell_types(cell, expected):
    workbook = xlsx.Workbook(
        make_workbook(
            {"A": make_sheet_xml(f"<row>{cell}</row>")}, SHARED_STRINGS_XML, STYLES_XML
        )
    )
    assert list(workbook.rows(workbook.sheets[0][1])) == [(1, [expected])]


def test_parses_sparse_rows_and_1904_date_system():
    sheet = make_sheet_xml(
        '<row r="3"><c r="AA3" s="1"><v>1.5</v></c><c><v>7</v></c></row>', "<row/>"
    )
    workbook = xlsx.Workbook(
        make_workbook({"A": sheet}, styles=STYLES_XML, from_1904=True)
    )
    assert list(workbook.rows(workbook.sheets[0][1])) == [
        (3, [None] * 26 + ["1904-01-02 12:00:00", "7"]),
        (4, []),
    ]


def test_parses_rows_and_shared_strings_across_chunk_boundaries():
    strings = [f"caña {number}" * (number % 7 + 1) for number in range(3000)]
    strings_xml = "".join(f"<si><t>{text}</t></si>" for text in strings)
    sheet = make_sheet_xml(
        *(
            f'<row><c t="s"><v>{number}</v></c><c><v>{number}.0</v></c></row>'
            for number in range(3000)
        )
    )
    workbook = xlsx.Workbook(make_workbook({"A": sheet}, strings_xml))
    expected = [
        (number + 1, [text, str(number)]) for number, text in enumerate(strings)
    ]
    assert list(workbook.rows(workbook.sheets[0][1])) == expected


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    sheets = {
        "Cut": VALID_SHEET_XML[:-15],
        "Absent": None,
        "Blank": make_sheet_xml(),
        "Headless": make_sheet_xml('<row r="2"><c><v>1</v></c></row>'),
        "Good": make_sheet_xml(
            ["Año", None, "AÑO", ""],
            ["1", " ", "", "beyond"],
            ["", None, None, "beyond"],
            ["1"],
        ),
    }
    files = {
        "mixed.xlsx": make_workbook(sheets),
        "empty.xlsx": b"",
        "page.xlsx": b"<html/>",
        "texts.xlsx": make_workbook({"A": VALID_SHEET_XML}, strings="<si>"),
        "cut.XLSX": make_workbook({"A": VALID_SHEET_XML})[:-30],
    }
    file_records = [
        {"file_name": name, "kind": "usage", "content": content}
        for name, content in files.items()
    ]
    return write_tables(tmp_path_factory.mktemp("damaged"), workbook_files=file_records)


def test_corrupt_files_and_sheets_are_reported_and_isolated(
    spark, damaged_dir, tmp_path
):
    status_rows = extract.ingest_rejects(spark, damaged_dir, tmp_path).collect()
    assert all((row.reason is None) == (row.status == "ok") for row in status_rows)
    assert_same_rows(
        (row[:5] for row in status_rows),
        [
            ("mixed.xlsx", 1, "Cut", "bad_sheet", 0),
            ("mixed.xlsx", 2, "Absent", "bad_sheet", 0),
            ("mixed.xlsx", 3, "Blank", "ok", 0),
            ("mixed.xlsx", 4, "Headless", "ok", 0),
            ("mixed.xlsx", 5, "Good", "ok", 2),
            *(
                (name, 0, None, "bad_file", 0)
                for name in ("empty.xlsx", "page.xlsx", "texts.xlsx", "cut.XLSX")
            ),
        ],
    )
    assert TableStore(spark, tmp_path).read("rejects").count() == 6


def test_ingests_only_non_empty_cells_under_a_header(spark, damaged_dir):
    cells = [(2, 1, "ano", "1"), (2, 2, "col_2", " "), (4, 1, "ano", "1")]
    assert_same_rows(
        extract.ingest_workbooks(spark, damaged_dir).collect(),
        [("mixed.xlsx", "usage", 5, "Good", *cell) for cell in cells],
    )


def test_special_file_names_and_kinds_round_trip_through_drop_dir(spark):
    names = [
        "_a.xlsx",
        ".b.xlsx",
        "c:d.xlsx",
        "[e]*{f}?.xlsx",
        "50%20+año #1.xlsx",
        "g.gz",
        "h._COPYING_",
        "i=j",
        "k\nl",
        "ñ_" * 70,
    ]
    kinds = ["usage", "", "_x/y"]
    file_records = [
        {"file_name": prefix + name, "kind": kinds[index % 3], "content": content}
        for index, name in enumerate(names)
        for prefix, content in (("", b"full"), ("_empty ", b""))
    ]
    with extract.unpacked(
        make_raw_df(spark, "workbook_files", file_records)
    ) as drop_dir:
        actual = rows_of(FileSource(spark, drop_dir).read().drop("path", "length"))
    assert_same_rows(actual, [record.values() for record in file_records])


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        extract.land_workbooks(tmp_path / "absent", TableStore(spark))


def test_large_workbook_sheets_are_distributed_across_tasks(
    spark, tmp_path, many_slices
):
    input_dir = tmp_path / "año [1]"
    input_dir.mkdir()
    sheets = {f"Hoja{number}": VALID_SHEET_XML for number in range(20)}
    (input_dir / "large.xlsx").write_bytes(
        make_workbook(sheets, strings=" " * 5 * 2**20)
    )
    (input_dir / "small.xlsx").write_bytes(make_workbook(sheets))
    (input_dir / "one sheet.xlsx").write_bytes(
        make_workbook({"A": VALID_SHEET_XML}, strings=" " * 3 * 2**20)
    )
    (input_dir / "broken.xlsx").write_bytes(b"x" * 3 * 2**20)
    decoded_df = decode_files(FileSource(spark, input_dir, "usage").read())
    large_df, small_df = (
        decoded_df.where(col("file_name") == f"{size}.xlsx").drop("file_name")
        for size in ("large", "small")
    )
    assert large_df.select(spark_partition_id()).distinct().count() > 2
    assert decoded_df.count() == 60 + 60 + 3 + 1
    assert_same_rows(large_df.collect(), small_df.collect())
    assert (
        "content" not in get_query_plan(decoded_df).split("RoundRobinPartitioning")[1]
    )


def test_oversized_workbook_is_rejected_without_being_read(spark, tmp_path):
    (tmp_path / "good.xlsx").write_bytes(make_workbook({"A": VALID_SHEET_XML}))
    with (tmp_path / "huge.xlsx").open("wb") as sparse_file:
        sparse_file.truncate(MAX_WORKBOOK_BYTES + 1)
    status_df = read_workbooks(FileSource(spark, tmp_path, "usage").read()).verdicts
    assert dict(status_df.select("file_name", "status").collect()) == {
        "good.xlsx": "ok",
        "huge.xlsx": "bad_file",
    }


def test_reading_headers_prunes_data_partitions(spark, tmp_path):
    (tmp_path / "good.xlsx").write_bytes(make_workbook({"A": VALID_SHEET_XML}))
    plan = get_query_plan(
        read_workbooks(FileSource(spark, tmp_path, "usage").read()).rows.where(
            "row_no = 1"
        )
    )
    assert plan.count("FileScan") == 1 and re.search(
        r"PartitionFilters: [^\]]*= headers", plan
    )


def parse_rows_with_regex(file_record: dict) -> list[dict]:
    """Parse a workbook with a minimal reference parser that supports only the markup in the sample workbooks."""
    if not zipfile.is_zipfile(io.BytesIO(file_record["content"])):
        return []
    archive = zipfile.ZipFile(io.BytesIO(file_record["content"]))
    members = {
        name: archive.read(name).decode(errors="replace") for name in archive.namelist()
    }

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in members.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    ]
    workbook_xml = members["xl/workbook.xml"]
    epoch = (
        datetime(1904, 1, 1)
        if re.search('date1904="(1|true)"', workbook_xml)
        else datetime(1899, 12, 30)
    )

    def parse_cell(cell: str) -> str | None:
        raw_value = html.unescape("".join(re.findall("<v>([^<]*)</v>", cell)))
        match "".join(re.findall(r'\A[^>]* t="(\w+)"', cell)):
            case "inlineStr":
                return extract_text(cell)
            case "s":
                return shared_strings[int(raw_value)]
            case "b":
                return str(raw_value == "1").upper()
            case "str":
                return raw_value
            case "" if raw_value and re.match(r'[^>]* s="[123]"', cell):
                return str(epoch + timedelta(seconds=round(float(raw_value) * 86400)))
            case "" if raw_value:
                return f"{Decimal(repr(float(raw_value))).normalize():f}"

    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="/?(?:xl/)?([^"]+)"',
            members["xl/_rels/workbook.xml.rels"],
        )
    )
    rows = []
    for sheet_no, (name, rel_id) in enumerate(
        re.findall(r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', workbook_xml), 1
    ):
        sheet_xml = members.get(f"xl/{targets[rel_id]}", "")
        for row in (
            sheet_xml.split('<row r="')[1:]
            if sheet_xml.endswith("</worksheet>")
            else ()
        ):
            cells = {
                cell.partition('"')[0].rstrip(digits): parse_cell(cell)
                for cell in row.split('<c r="')[1:]
            }
            location = {
                "sheet_no": sheet_no,
                "sheet_name": html.unescape(name),
                "row_no": int(row.partition('"')[0]),
            }
            rows.append(
                {
                    **file_record,
                    **location,
                    "cells": [cells.get(column) for column in COLUMN_LETTERS],
                }
            )
    return rows


@pytest.fixture(scope="module")
def sample_as_sheet_rows(sample_dir, tmp_path_factory):
    file_records = pq.read_table(f"{sample_dir}/workbook_files.parquet").to_pylist()
    return write_tables(
        tmp_path_factory.mktemp("decoded"),
        sheet_rows=[
            row for record in file_records for row in parse_rows_with_regex(record)
        ],
    )


def test_sample_cells_match_reference_parser(spark, sample_dir, sample_as_sheet_rows):
    assert_same_rows(
        rows_of(extract.ingest_workbooks(spark, sample_dir)),
        rows_of(run_sql(NON_EMPTY_CELLS_SQL, sample_as_sheet_rows)),
    )


def test_sample_record_counts_match_reference_parser(
    spark, sample_dir, sample_as_sheet_rows
):
    actual = (
        extract.ingest_rejects(spark, sample_dir)
        .where("data_rows > 0")
        .drop("sheet_name", "status", "reason")
    )
    expected = run_sql(
        f"SELECT file_name, sheet_no, count(DISTINCT row_no) FROM ({NON_EMPTY_CELLS_SQL}) GROUP BY ALL",
        sample_as_sheet_rows,
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


def test_streamed_sample_records_match_reference_parser(
    spark, sample_dir, sample_as_sheet_rows
):
    assert_matches_sql(
        streams.stream_workbook_ingest(spark, sample_dir),
        "conform_sheets",
        sample_as_sheet_rows,
    )


def test_full_run_on_sample_matches_reference_parser(
    spark, sample_dir, sample_as_sheet_rows
):
    sql = load_statement("ml_table")
    for statement_name, kind in (
        ("conform_haulage", "usage"),
        ("conform_orders", "orders"),
    ):
        sql = sql.replace(
            load_statement(statement_name),
            f"FROM ({load_statement('conform_sheets')}) WHERE kind = '{kind}'",
        )
    assert_same_rows(
        rows_of(publishing.full_run(spark, sample_dir)),
        rows_of(run_sql(sql, sample_as_sheet_rows)),
    )
