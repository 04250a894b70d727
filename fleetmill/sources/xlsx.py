"""Parse the cell values of an XLSX file as strings. Spark has no XLSX reader, so this runs in Python tasks."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from functools import lru_cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, ParseError
from xml.parsers.expat import ExpatError, ParserCreate

from numpy import format_float_positional

# Exceptions raised by a corrupt, encrypted or incomplete archive or XML member.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in date and time formats, and a pattern for the literal text in a custom format.
_DATE_FORMAT_IDS = (*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59))
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
# The XLSX escape sequence for a control character, or for an underscore that would look like the start of an escape.
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-F]|005F|FFF[EF])_")
_COLUMN_LETTERS = re.compile("[A-Z]{0,3}")
_ROW_NUMBER = re.compile("[0-9]{1,9}")
_BLOCK_BYTES = 2**13
# Cell values often repeat, so up to this many decoded values are cached while a sheet is read.
VALUE_CACHE_SIZE = 2**14


class Workbook:
    """An XLSX workbook reader. ``sheets`` lists each sheet's name and archive member in tab order."""

    def __init__(self, content: bytes | BinaryIO) -> None:
        self._archive = zipfile.ZipFile(
            io.BytesIO(content) if isinstance(content, bytes) else content
        )
        workbook_path = self._links("").get("officeDocument", "xl/workbook.xml")
        workbook_root = self._parse(workbook_path)
        rels = self._links(workbook_path)
        self.sheets = [
            (sheet.get("name"), rels.get(_get_relationship_id(sheet), ""))
            for sheet in workbook_root.iterfind("{*}sheets/{*}sheet")
        ]
        if not self.sheets:
            raise ValueError("the workbook lists no sheets")
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook_root.iterfind("{*}workbookPr")
        )
        self._date_styles = (
            _date_styles(self._parse(rels["styles"])) if "styles" in rels else set()
        )
        self._unread_strings = (
            self._elements(rels["sharedStrings"], "*", "si")
            if "sharedStrings" in rels
            else ()
        )
        self._strings: list[str] = []

    def read_strings(self) -> None:
        """Load the shared strings table once. It can make up much of the file, so it isn't loaded on open."""
        self._strings.extend(map(_extract_text, self._unread_strings))

    def check(self, member: str) -> None:
        """Raise unless the entire sheet is well-formed XML, so that its rows can then be streamed safely."""
        with self._archive.open(member) as stream:
            ParserCreate(namespace_separator="}").ParseFile(stream)

    def rows(self, member: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield each row's number in the sheet and its values starting at column A, with None for missing cells."""
        self.read_strings()
        parse_value = lru_cache(VALUE_CACHE_SIZE)(self._value)
        row_no = 0
        for row in self._elements(member, "*/{*}sheetData", "row"):
            row_no = (
                int(row.get("r"))
                if _ROW_NUMBER.fullmatch(row.get("r", ""))
                else row_no + 1
            )
            namespace = row.tag.removesuffix("row")
            column_no = 0
            values = {}
            value_tag = f"{namespace}v"
            for cell in row.findall(f"{namespace}c"):
                cell_ref, kind = cell.get("r"), cell.get("t", "n")
                column_no = (
                    cell_ref and _parse_column_number(cell_ref)
                ) or column_no + 1
                if kind == "inlineStr":
                    values[column_no] = "".join(
                        map(_extract_text, cell.findall(f"{namespace}is"))
                    )
                else:
                    values[column_no] = parse_value(
                        kind, cell.get("s", "0"), cell.findtext(value_tag)
                    )
            yield row_no, list(map(values.get, range(1, max(values, default=0) + 1)))

    def _value(self, kind: str, style: str, raw_value: str | None) -> str | None:
        if kind == "e" or not raw_value:
            return None
        try:
            if kind == "s":
                return self._strings[int(raw_value)]
            if kind == "n":
                return self._number(
                    float(raw_value), is_date=style in self._date_styles
                )
            if kind == "b":
                return "TRUE" if raw_value.strip() in ("1", "true") else "FALSE"
            if kind == "d":
                return _format_timestamp(
                    datetime.fromisoformat(raw_value).replace(tzinfo=None)
                )
        except (IndexError, OverflowError, ValueError):
            return None
        return raw_value

    def _number(self, number: float, is_date: bool) -> str:
        """Format a numeric cell as a timestamp or a decimal. Out-of-range dates are formatted as numbers."""
        if is_date:
            # The 1900 date system includes a nonexistent 29 February 1900, which shifts earlier dates by one day.
            epoch = (
                datetime(1904, 1, 1)
                if self._from_1904
                else datetime(1899, 12, 31 if 0 < number < 60 else 30)
            )
            with suppress(OverflowError, ValueError):
                return _format_timestamp(epoch + timedelta(days=number))
        number_repr = repr(number)
        return (
            format_float_positional(number, trim="-")
            if "e" in number_repr
            else number_repr.removesuffix(".0")
        )

    def _parse(self, member: str) -> Element:
        return ElementTree.fromstring(self._archive.read(member))

    def _elements(self, member: str, parent_path: str, name: str) -> Iterator[Element]:
        """Stream the ``name`` elements under ``parent_path`` from a large member, freeing each once it is read.

        Completed elements are removed from the tree after every block, which avoids Python overhead for each of
        their descendants.
        """
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)

        def drain_elements(completed: slice) -> Iterator[Element]:
            for parent in document.findall(parent_path):
                yield from (
                    child
                    for child in parent[completed]
                    if child.tag.rpartition("}")[2] == name
                )
                del parent[completed]

        with self._archive.open(member) as stream:
            while block := stream.read(_BLOCK_BYTES):
                parser.feed(block)
                yield from drain_elements(slice(-1))
        parser.close()
        yield from drain_elements(slice(None))

    def _links(self, member: str) -> dict[str, str]:
        """Return a member's relationship targets, keyed by both relationship ID and relationship type."""
        folder, name = posixpath.split(member)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        return {
            key: posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            for rel in (
                self._parse(rels_path) if rels_path in self._archive.namelist() else ()
            )
            for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
        }


def unescape_text(text: str) -> str:
    """Decode the ``_xHHHH_`` escape sequences for control characters in a cell's text."""
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _get_relationship_id(sheet: Element) -> str | None:
    return next((value for key, value in sheet.items() if key.endswith("}id")), None)


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference (28 for 'AB7'), or 0 if it has no column letters."""
    number = 0
    for letter in _COLUMN_LETTERS.match(cell_ref)[0]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return unescape_text(text)


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that have a date or time number format."""
    is_date = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_tokens = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[custom_format.get("numFmtId")] = bool(
            re.search("[ymdhs]", format_tokens, re.IGNORECASE)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    }


def _format_timestamp(moment: datetime) -> str:
    return (moment + timedelta(seconds=0.5)).isoformat(" ", "seconds")
