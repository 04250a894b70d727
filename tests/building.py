"""Builders for small test tables and workbooks. All data is synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetmill.sources.filesystem import StoragePath
from fleetmill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULT_LINEAGE = {
    "origen_file": "export.xlsx",
    "origen_hoja": "Hoja1",
    "loaded_at": datetime(2022, 1, 1),
}
_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_trip(
    tractor: str | None, fecha: str | None, peso: str | None, **overrides: object
) -> dict:
    return {
        "tractor": tractor,
        "fecha_de_movimiento": fecha,
        "peso_neto": peso,
        **_DEFAULT_LINEAGE,
        **overrides,
    }


def make_order(
    orden: int,
    equipo: str | None,
    clase: str | None,
    inicio: str | None = None,
    fin: str | None = None,
    **overrides: object,
) -> dict:
    return {
        "orden": orden,
        "equipo": equipo,
        "clase_de_orden": clase,
        "fecha_inicio": inicio,
        "fecha_fin": fin,
        **_DEFAULT_LINEAGE,
        **overrides,
    }


def make_event(
    event_id: int,
    tractor: str,
    momento: str,
    tipo: str = "PARADA_NO_PROGRAMADA",
    received: str | None = None,
) -> dict:
    timestamps = {
        "momento": datetime.fromisoformat(momento),
        "received_at": datetime.fromisoformat(received or momento),
    }
    return {"evento_id": event_id, "tractor": tractor, "tipo": tipo, **timestamps}


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns}),
    )


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **tables: Sequence[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_commit_failure(after_write: bool = False) -> AbstractContextManager:
    """Make every table store commit fail, either just before or just after it takes effect."""
    original_create_text = StoragePath.create_text

    def failing_create_text(path: StoragePath, text: str) -> None:
        if after_write:
            original_create_text(path, text)
        raise OSError("storage went away")

    return patch.object(StoragePath, "create_text", failing_create_text)


def make_sheet_xml(*rows: str | Sequence[str | None]) -> str:
    """Build worksheet XML from rows given as raw XML or as lists of cell values."""

    def make_cell_xml(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    body = "".join(
        (
            row
            if isinstance(row, str)
            else f"<row>{''.join(map(make_cell_xml, row))}</row>"
        )
        for row in rows
    )
    return f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>'


def make_workbook(
    sheets: Mapping[str, str | None],
    strings: str = "",
    styles: str = "",
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file. A sheet given as None is listed in the workbook but omitted from the archive."""
    members = {
        f"tab{index}.xml": ("worksheet", xml)
        for index, xml in enumerate(sheets.values())
    }
    members["strings.xml"] = (
        "sharedStrings",
        f'<sst xmlns="{_MAIN_NAMESPACE}">{strings}</sst>',
    )
    members["styles.xml"] = (
        "styles",
        f'<styleSheet xmlns="{_MAIN_NAMESPACE}">{styles}</styleSheet>',
    )
    relationships = (
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="/xl/{name}"/>'
        for name, (rel_type, _) in members.items()
    )
    sheet_elements = (
        f'<sheet name={quoteattr(name)} r:id="tab{index}.xml"/>'
        for index, name in enumerate(sheets)
    )
    workbook_body = f'<workbookPr date1904="{int(from_1904)}"/><sheets>{"".join(sheet_elements)}</sheets>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{workbook_body}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        for name, (_, xml) in members.items():
            if xml is not None:
                archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()
