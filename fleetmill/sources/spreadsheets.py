"""Read and write tables as directories of XLSX files, for spreadsheet users.

Spark serializes the rows to XML, and each task writes its partition to workbooks small enough to open.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import count, islice
from xml.sax.saxutils import escape, unescape

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    datediff,
    get,
    lit,
    raise_error,
    replace,
    transform,
    when,
    year,
)
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from fleetmill.sources import xlsx
from fleetmill.sources.folders import FileSource, unpack_files
from fleetmill.sources.workbooks import decode_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_WORKBOOK = 100_000

# Spreadsheets store numbers as doubles, so larger integers are written as text.
_MAX_SAFE_INTEGER = 2**53 - 1
_TEXT_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"
_NUMBER_START = "<c><v>"
_DATE_START = '<c s="1"><v>'
_VALUE_END = "</v></c>"
_CONTROL_CHARS = r"\x00-\x08\x0b-\x1f\ufffe\uffff"
# Matches a control character, or an underscore that looks like the start of an escape sequence.
# Starting with a single character class makes the search fastest.
_NEEDS_ESCAPE = re.compile(f"[{_CONTROL_CHARS}_](?:(?<!_)|(?=x[0-9A-Fa-f]{{4}}))")

# Static ZIP members of a single-sheet workbook. Style 1 is the date format.
_OOXML_NAMESPACE_PREFIX = "http://schemas.openxmlformats.org"
_MAIN = f"{_OOXML_NAMESPACE_PREFIX}/spreadsheetml/2006/main"
_LINKS = f"{_OOXML_NAMESPACE_PREFIX}/officeDocument/2006/relationships"
_OOXML_MIME_PREFIX = "application/vnd.openxmlformats"
_STATIC_ZIP_MEMBERS = {
    "[Content_Types].xml": f"""<Types xmlns="{_OOXML_NAMESPACE_PREFIX}/package/2006/content-types">
        <Default Extension="rels" ContentType="{_OOXML_MIME_PREFIX}-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_OOXML_MIME_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>
        <Override PartName="/xl/sheet.xml" ContentType="{_OOXML_MIME_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_OOXML_MIME_PREFIX}-officedocument.spreadsheetml.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_OOXML_NAMESPACE_PREFIX}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_OOXML_NAMESPACE_PREFIX}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_LINKS}/worksheet" Target="sheet.xml"/>
        <Relationship Id="rId2" Type="{_LINKS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">
        <sheets><sheet name="Datos" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN}">
        <fonts><font/></fonts><fills><fill><patternFill/></fill></fills><borders><border/></borders>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}
_SHEET_PATH = "xl/sheet.xml"
_SHEET_START = f'<worksheet xmlns="{_MAIN}"><sheetData>'
_SHEET_END = "</sheetData></worksheet>"
_EXPORTED_CELL_PATTERN = (
    f"(?:{_NUMBER_START}|{_DATE_START})[-+.0-9E]++{_VALUE_END}|<c/>|"
    rf"{_TEXT_START}(?:[^<>&{_CONTROL_CHARS}\ud800-\udfff]++|&(?:amp|lt|gt);)*+{_TEXT_END}"
)
_EXPORTED_ROW_PATTERN = re.compile(f"<row>(?:{_EXPORTED_CELL_PATTERN})*")


class ExportedWorkbook(xlsx.Workbook):
    """A fast reader for ``write_spreadsheets`` output that splits the sheet into cells without building an XML tree.

    Falls back to the standard parser for any other markup, such as a sheet re-saved by a spreadsheet application.
    """

    def check(self, member: str) -> None:
        if self._written_rows(member) is None:
            super().check(member)

    def rows(self, member: str) -> Iterator[tuple[int, list[str | None]]]:
        if (rows := self._written_rows(member)) is None:
            return super().rows(member)
        parse_value = lru_cache(xlsx.VALUE_CACHE_SIZE)(self._written_value)
        return enumerate(
            (list(map(parse_value, row.split("<c")[1:])) for row in rows), start=1
        )

    def _written_rows(self, member: str) -> list[str] | None:
        return self._sheet_rows if member == _SHEET_PATH else None

    @cached_property
    def _sheet_rows(self) -> list[str] | None:
        sheet_xml = self._archive.read(_SHEET_PATH).decode(errors="surrogateescape")
        *rows, suffix = sheet_xml.removeprefix(_SHEET_START).split("</row>")
        matches_export_format = (
            sheet_xml.startswith(_SHEET_START)
            and suffix == _SHEET_END
            and all(map(_EXPORTED_ROW_PATTERN.fullmatch, rows))
        )
        return rows if matches_export_format else None

    def _written_value(self, markup: str) -> str | None:
        """Parse a cell value from the markup that follows its opening '<c'."""
        cell = f"<c{markup}"
        if cell.endswith(_TEXT_END):
            return xlsx.unescape_text(
                unescape(cell.removeprefix(_TEXT_START).removesuffix(_TEXT_END))
            )
        style = "1" if cell.startswith(_DATE_START) else "0"
        return self._value(
            "n", style, cell.partition("<v>")[2].removesuffix(_VALUE_END)
        )


def write_spreadsheets(
    rows: DataFrame, folder: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> None:
    """Write a flat table as XLSX files. Numbers and dates become typed cells, and everything else becomes text."""
    header = (
        "<row>"
        + "".join(_TEXT_START + escape(name) + _TEXT_END for name in rows.columns)
        + "</row>"
    )

    def build_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xml_rows = (row for batch in batches for row in batch.column(0).to_pylist())
        file_names = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.xlsx"
            for file_index in count()
        )
        while chunk := list(islice(xml_rows, rows_per_workbook)):
            yield pa.record_batch(
                {
                    "file_name": [next(file_names)],
                    "kind": [""],
                    "content": [_build_workbook([header, *chunk])],
                }
            )

    unpack_files(
        rows_to_xml(rows).mapInArrow(
            build_workbooks, "file_name string, kind string, content binary"
        ),
        folder,
    )


def rows_to_xml(rows: DataFrame) -> DataFrame:
    # The lambda makes Spark's codegen split this projection into several methods. For a wide table, a single method
    # is too large for the JVM to JIT-compile and takes three times as long.
    open_tag = transform(array(lit("<row>")), lambda tag: tag)[0]
    return rows.select(
        concat(open_tag, *map(_cell_to_xml, rows.schema), lit("</row>")).alias("xml")
    )


def read_spreadsheets(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read a table written by ``write_spreadsheets``. Unlike during ingestion, a corrupt file raises an error."""
    decoded_df = decode_files(
        FileSource(spark, list(folders), kind="").read(), ExportedWorkbook
    )
    corrupt_file_error = raise_error(concat_ws(": ", "file_name", "reason"))
    records_df = decoded_df.where(
        when(col("reason").isNotNull(), corrupt_file_error).otherwise(col("row_no") > 1)
    )
    return records_df.select(
        *(
            get("cells", index).cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        )
    )


def _cell_to_xml(field: StructField) -> Column:
    value = col(field.name)
    text = value.cast("string")
    cell = when(value.isNull(), "<c/>")
    if isinstance(field.dataType, NumericType):
        in_safe_range = value.between(-_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER)
        cell = cell.when(
            in_safe_range, concat(lit(_NUMBER_START), text, lit(_VALUE_END))
        )
    if isinstance(field.dataType, DateType):
        serial_date = datediff(value, lit("1899-12-30")).cast("string")
        cell = cell.when(
            year(value) > 1900, concat(lit(_DATE_START), serial_date, lit(_VALUE_END))
        )
    for character in "&<>":
        text = replace(text, lit(character), lit(escape(character)))
    return cell.otherwise(concat(lit(_TEXT_START), text, lit(_TEXT_END)))


def _build_workbook(rows: list[str]) -> bytes:
    escaped_rows = _NEEDS_ESCAPE.sub(
        lambda match: f"_x{ord(match[0]):04X}_", "".join(rows)
    )
    sheet_xml = f"{_SHEET_START}{escaped_rows}{_SHEET_END}"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in {**_STATIC_ZIP_MEMBERS, _SHEET_PATH: sheet_xml}.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
