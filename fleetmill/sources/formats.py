"""Output formats for published tables. Each preserves types and column order, and distinguishes '' from null."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import StructType

from fleetmill.sources.filesystem import as_pattern
from fleetmill.sources.spreadsheets import read_spreadsheets, write_spreadsheets

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class TableFormat(NamedTuple):
    """A format's writer, which saves a table to a new directory, and its reader, which loads such directories."""

    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, StructType, Sequence[str]], DataFrame]


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def _read_parquet(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(as_pattern, folders))


def _write_csv(rows: DataFrame, folder: str) -> None:
    # Spark writes a file for the first partition even if it is empty, and tools that infer the schema from that file
    # then fail on the others. Range repartitioning by partition ID removes empty partitions and preserves row order.
    indexed_df = rows.withColumns(
        {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    repartitioned_df = (
        indexed_df.repartitionByRange("_slice")
        .sortWithinPartitions("_place")
        .drop("_slice", "_place")
    )
    repartitioned_df.write.options(**_CSV_OPTIONS).csv(folder)


def _read_csv(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    # Null is written as an empty field and '' as "". The reader distinguishes them only if nullValue is non-empty.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0null"
    )
    return reader.csv([as_pattern(folder) for folder in folders])


FORMATS = {
    "parquet": TableFormat(_write_parquet, _read_parquet),
    "csv": TableFormat(_write_csv, _read_csv),
    "xlsx": TableFormat(write_spreadsheets, read_spreadsheets),
}
