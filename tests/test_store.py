"""Tests for the table store and the shared checkpoint directory."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fleetmill.sources import xlsx
from fleetmill.sources.filesystem import StoragePath
from fleetmill.sources.formats import FORMATS
from fleetmill.sources.spreadsheets import read_spreadsheets, write_spreadsheets
from fleetmill.sources.store import TableSpec, TableStore
from fleetmill.workspace import (
    materialize,
    new_scratch_path,
    scratch_tables,
    get_checkpoint_dir,
)
from tests.building import inject_commit_failure
from tests.comparing import rows_of

NUMBERS_TABLE = TableSpec("numbers", "id bigint", lambda: (col("id") / 10).cast("int"))


def read_ids(store: TableStore, table: TableSpec | str = NUMBERS_TABLE) -> list[int]:
    return sorted(
        row.id for row in TableStore(store.spark, store.folder).read(table).collect()
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_values_round_trip_in_every_format(spark, tmp_path, file_format):
    # Synthetic edge-case strings.
    strings = [
        "",
        None,
        " a ",
        'x,"y"\r\nz\n',
        "<&>",
        "\\N",
        "null",
        "007",
        "\x01_x0041__x000D_",
        "%s",
        "caña",
    ]
    rows = [
        (
            text,
            2**62 + 1,
            0.1 + 0.2,
            True,
            date(2017, 10, 15),
            datetime(2017, 10, 15, 0, 30, 0, 7),
        )
        for text in strings
    ]
    rows += [
        (None,) * 6,
        ("a", -3, math.inf, False, date(1900, 1, 1), None),
        ("b", 0, 1e-20, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "z string, y long, x double, w boolean, v date, u timestamp_ntz"
    )

    TableStore(spark, tmp_path / "out [1]").publish(
        {"full": df, "empty": df.where("y = 99")}, file_format
    )
    store = TableStore(spark, tmp_path / "out [1]")
    assert store.read("full").dtypes == store.read("empty").dtypes == df.dtypes
    assert sorted(map(repr, rows_of(store.read("full")))) == sorted(map(repr, rows))
    assert store.read("empty").isEmpty()


def test_long_table_is_split_into_workbooks_and_corrupt_workbook_raises(
    spark, tmp_path
):
    df = spark.range(0, 25, numPartitions=2)
    write_spreadsheets(df, tmp_path, rows_per_workbook=10)
    assert len(list(tmp_path.glob("*.xlsx"))) == 4
    assert (
        sorted(read_spreadsheets(spark, df.schema, [tmp_path]).collect())
        == df.collect()
    )

    next(tmp_path.glob("*.xlsx")).write_bytes(b"")
    with pytest.raises(PySparkException, match="not a zip file"):
        read_spreadsheets(spark, df.schema, [tmp_path]).collect()


def read_ids_from_files(directory: Path, file_format: str) -> list[int]:
    """Read IDs recursively from a directory, bypassing the store as an external reader would."""
    if file_format != "xlsx":
        return sorted(
            ds.dataset(directory, format=file_format).to_table()["id"].to_pylist()
        )
    workbooks = (xlsx.Workbook(file.read_bytes()) for file in directory.rglob("*.xlsx"))
    return sorted(
        int(cells[0])
        for wb in workbooks
        for row_no, cells in wb.rows(wb.sheets[0][1])
        if row_no > 1
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_external_reader_sees_only_current_rows_at_stable_path(
    spark, tmp_path, file_format
):
    def publish_and_read(row_count: int) -> list[int]:
        TableStore(spark, tmp_path).publish({"a": spark.range(row_count)}, file_format)
        return read_ids_from_files(tmp_path / "a", file_format)

    assert (publish_and_read(3), publish_and_read(2)) == ([0, 1, 2], [0, 1])
    for after_writing, committed_ids in ((False, [0, 1]), (True, [0, 1, 2, 3])):
        with inject_commit_failure(after_writing), pytest.raises(OSError):
            publish_and_read(4)
        assert (
            read_ids_from_files(tmp_path / "a", file_format),
            read_ids(TableStore(spark, tmp_path), "a"),
        ) == ([0, 1], committed_ids)
    assert (publish_and_read(4), publish_and_read(0)) == ([0, 1, 2, 3], [])


def test_publish_completes_pending_moves_from_interrupted_publish(spark, tmp_path):
    with patch.object(StoragePath, "move_to", side_effect=OSError), pytest.raises(
        OSError
    ):
        TableStore(spark, tmp_path).publish({"a": spark.range(2)})
    TableStore(spark, tmp_path).publish({"b": spark.range(1)})
    assert read_ids_from_files(tmp_path / "a", "parquet") == [0, 1]


def test_publish_overwrites_rows_and_retains_superseded_files(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.publish({"a": spark.range(3), "b": spark.range(2)})
    assert store.superseded() == []
    store.publish({"a": spark.range(0)})
    assert (read_ids(store, "a"), read_ids(store, "b"), store.folders("a")) == (
        [],
        [0, 1],
        [f"{tmp_path}/a"],
    )
    assert [
        read_ids_from_files(Path(directory), "parquet")
        for directory in store.superseded()
    ] == [[0, 1, 2]]


def test_failed_publish_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(5).where(assert_true(col("id") < 4).isNull())
    with pytest.raises(Exception, match="is not true"):
        store.publish({"a": spark.range(5), "b": failing_df})
    assert read_ids(store, "a") == read_ids(store, "b") == [0]
    assert store.read("a").count() == 1


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    assert read_ids(store) == []
    with store.transaction():
        store.append(NUMBERS_TABLE, spark.range(5, 30, 5))
    affected_dirs = store.folders("numbers", {0, 1})
    unaffected_dirs = store.folders("numbers", {2})
    with store.transaction():
        store.merge(
            NUMBERS_TABLE,
            spark.range(5, 15, 5),
            lambda existing_df, incoming_df: existing_df.subtract(incoming_df),
        )
    assert read_ids(store) == [15, 20, 25]
    assert store.folders("numbers", {0, 2}) == unaffected_dirs
    assert store.superseded() == sorted(affected_dirs)


@pytest.mark.parametrize(
    "table", [NUMBERS_TABLE, TableSpec("numbers", "id bigint")], ids=["parts", "whole"]
)
def test_small_appends_are_compacted(spark, tmp_path, table):
    store = TableStore(spark, tmp_path)
    for row_id in (10, 0, 1, 2, 3):
        with patch(
            "fleetmill.sources.store.MOST_FOLDERS_PER_PART", 3
        ), store.transaction():
            store.append(table, spark.range(row_id, row_id + 1))
    assert read_ids(store) == [0, 1, 2, 3, 10]
    assert len(store.folders("numbers")) == 2


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.publish({"a": spark.range(2)})
    assert read_ids(first_writer, "a") == [0]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cleanup_deletes_scratch_tables_but_not_preexisting_directory(spark, tmp_path):
    with scratch_tables(spark) as write_scratch:
        file = StoragePath(spark, write_scratch(spark.range(3)).inputFiles()[0])
        assert file.exists()
    with pytest.raises(FileExistsError), StoragePath(
        spark, tmp_path
    ).temporary_folder():
        pass
    assert tmp_path.exists() and not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
