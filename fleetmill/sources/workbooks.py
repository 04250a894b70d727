"""Decode workbook files into sheet rows, with a parse status for every sheet and unreadable file."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmill.operators.joins import null_safe_join
from fleetmill.operators.sheets import (
    FILE_KEY,
    SHEET_KEY,
    data_rows,
    extract_sheet_headers,
)
from fleetmill.sources import xlsx
from fleetmill.sources.folders import MAX_INLINE_BYTES, resolve_arrow_path
from fleetmill.workspace import materialize_to_parquet

OK = "ok"
BAD_SHEET = "bad_sheet"
BAD_FILE = "bad_file"

# A task holds a workbook's bytes and shared strings in memory, so larger files are rejected without being read.
MAX_WORKBOOK_BYTES = 2**31 - 1
_MAX_TASKS_PER_FILE = 16
_BYTES_PER_TASK = 2**22
_ROWS_PER_BATCH = 5000
_DECODED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "kind": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "status": pa.string(),
        "reason": pa.string(),
    }
)

# Pickle the decoding code by value, so this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DecodedWorkbooks(NamedTuple):
    """The ``rows`` of all readable sheets, and the parse status (``verdicts``) of every sheet and unreadable file."""

    rows: DataFrame
    verdicts: DataFrame

    @property
    def rejects(self) -> DataFrame:
        return self.verdicts.where(col("status") != OK)

    def record_counts(self) -> DataFrame:
        """Return the parse statuses with each sheet's record count in a ``data_rows`` column."""
        widths_df = extract_sheet_headers(self.rows).select(
            *SHEET_KEY, size("header").alias("width")
        )
        counts_df = (
            data_rows(self.rows, widths_df)
            .groupBy(*SHEET_KEY)
            .agg(count("*").alias("data_rows"))
        )
        return null_safe_join(self.verdicts, counts_df, SHEET_KEY).fillna(
            0, ["data_rows"]
        )


def read_workbooks(files_df: DataFrame) -> DecodedWorkbooks:
    """Decode workbooks once, materializing headers, data and statuses as separate partitions for downstream steps."""
    section = (
        when(col("status").isNotNull(), "verdicts")
        .when(col("row_no") == 1, "headers")
        .otherwise("data")
    )
    decoded_df = materialize_to_parquet(
        decode_files(_rebalance_files(files_df)).withColumn("section", section),
        divided_by=["section"],
    )
    headers_df, data_df, status_df = (
        decoded_df.where(col("section") == name)
        for name in ("headers", "data", "verdicts")
    )
    # The redundant row_no literal and filter let Spark prune a whole section when a query only needs the other one.
    rows_df = headers_df.withColumn("row_no", lit(1)).unionByName(
        data_df.where(col("row_no") != 1)
    )
    return DecodedWorkbooks(
        rows_df.drop("section", "status", "reason"),
        status_df.drop("section", "row_no", "cells"),
    )


def decode_files(
    files_df: DataFrame, reader: type[xlsx.Workbook] = xlsx.Workbook
) -> DataFrame:
    """Decode the output of ``FileSource.read`` into sheet rows and parse statuses on the executors.

    A sheet is a single compressed stream and isn't splittable, but the format limits it to a million rows, which
    are emitted in batches as they are read. The sheets of a large workbook are distributed round-robin across
    several tasks, which receive only the file's path.
    """
    is_large = col("length") > MAX_INLINE_BYTES
    num_tasks = least(ceil(col("length") / MAX_INLINE_BYTES), lit(_MAX_TASKS_PER_FILE))
    small_files_df = files_df.where(~is_large).withColumns(
        {"tasks": lit(1), "task": lit(0)}
    )
    large_files_df = files_df.where(is_large).withColumns(
        {"tasks": num_tasks, "task": explode(sequence(lit(0), num_tasks - 1))}
    )
    # These rows are tiny but expensive to process, so set the partition count explicitly instead of leaving it to AQE.
    repartitioned_df = large_files_df.drop("content").repartition(
        int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    splits_df = small_files_df.unionByName(repartitioned_df, allowMissingColumns=True)
    splits_df = splits_df.select(
        *FILE_KEY, "path", "length", "content", "task", "tasks"
    )
    return splits_df.mapInArrow(
        partial(_decode_batches, reader), from_arrow_schema(_DECODED_SCHEMA)
    )


def _rebalance_files(files_df: DataFrame) -> DataFrame:
    """Repartition based on the total size of the small files. A scan packs the largest into its first partition."""
    file_count, total_bytes = (
        files_df.where(col("length") <= MAX_INLINE_BYTES)
        .agg(count("*"), F.sum("length"))
        .first()
    )
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(
            1,
            min(file_count, num_cores),
            math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
        ),
        "path",
    )


def _decode_batches(
    reader: type[xlsx.Workbook], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splits = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    records = (
        record for split in splits for record in _decode_assigned_sheets(reader, *split)
    )
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DECODED_SCHEMA)


def _fetch_workbook(path: str, task_index: int) -> bytes | None:
    """Return a large workbook's bytes, or None if it has no sheet for this task.

    Storage errors fail the task instead of being reported as file corruption.
    """
    fs, fs_path = resolve_arrow_path(path)
    with fs.open_input_file(fs_path) as file:
        with suppress(*xlsx.CORRUPT_FILE_ERRORS):
            if task_index >= len(xlsx.Workbook(file).sheets):
                return None
        return file.read_at(file.size(), 0)


def _decode_assigned_sheets(
    reader: type[xlsx.Workbook],
    file_name: str,
    kind: str,
    path: str,
    length: int,
    content: bytes | None,
    task_index: int,
    num_tasks: int,
) -> Iterator[dict]:
    """Decode the sheets assigned to one task. A corrupt file or sheet doesn't affect the others."""
    file_fields = {"file_name": file_name, "kind": kind}
    if (
        content is None
        and length <= MAX_WORKBOOK_BYTES
        and (content := _fetch_workbook(path, task_index)) is None
    ):
        return
    try:
        if length > MAX_WORKBOOK_BYTES:
            raise ValueError(
                f"the file has {length} bytes, and at most {MAX_WORKBOOK_BYTES} can be read"
            )
        workbook = reader(content)
        workbook.read_strings()
    except xlsx.CORRUPT_FILE_ERRORS as error:
        if task_index == 0:
            yield {
                **file_fields,
                "sheet_no": 0,
                "status": BAD_FILE,
                "reason": f"{type(error).__name__}: {error}",
            }
        return
    for sheet_no, (sheet_name, member) in islice(
        enumerate(workbook.sheets, start=1), task_index, None, num_tasks
    ):
        sheet_fields = {**file_fields, "sheet_no": sheet_no, "sheet_name": sheet_name}
        try:
            workbook.check(member)
        except xlsx.CORRUPT_FILE_ERRORS as error:
            yield {
                **sheet_fields,
                "status": BAD_SHEET,
                "reason": f"{type(error).__name__}: {error}",
            }
            continue
        yield {**sheet_fields, "status": OK}
        for row_no, cells in workbook.rows(member):
            yield {**sheet_fields, "row_no": row_no, "cells": cells}
