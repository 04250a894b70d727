"""Streaming ingestion of workbooks from a drop directory into conformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetmill.incremental.parts import hashed_part, period_part
from fleetmill.operators.sheets import conform_sheets
from fleetmill.sources.filesystem import StoragePath
from fleetmill.sources.folders import FileSource
from fleetmill.sources.store import TableSpec, TableStore
from fleetmill.sources.workbooks import read_workbooks
from fleetmill.streaming.runner import list_batch_files, start_incremental_query
from fleetmill.workspace import materialize

_LINEAGE_SCHEMA = "file_name string, kind string, sheet_no int, sheet_name string"
_TYPED_SCHEMA = (
    "equipo string, year int, month int, toneladas double, clase string, dias_om double"
)
RECORDS = TableSpec(
    "records", f"{_LINEAGE_SCHEMA}, row_no int, {_TYPED_SCHEMA}", period_part
)
REJECTS = TableSpec(
    "rejects",
    f"{_LINEAGE_SCHEMA}, status string, reason string",
    lambda: hashed_part("file_name"),
)


def start_workbook_ingest(
    drop_dir: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each new workbook's records to ``RECORDS`` and unreadable input to ``REJECTS``.

    Files must be added to the directory atomically, for example by a rename.
    """
    source = FileSource(
        store.spark, StoragePath(store.spark, drop_dir).require_folder()
    )

    def process_batch(files_df: DataFrame) -> None:
        files_df = materialize(files_df)
        parsed = read_workbooks(
            files_df.unionByName(source.empty_ones(list_batch_files(store), files_df))
        )
        store.append(RECORDS, conform_sheets(parsed.rows))
        store.append(REJECTS, parsed.rejects)

    return start_incremental_query(source.stream(), store, process_batch, every)
