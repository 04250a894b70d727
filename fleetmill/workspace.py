"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is left on an executor's own disk or memory, so losing an executor only repeats its running tasks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from fleetmill.sources.filesystem import StoragePath, as_pattern

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process. This is false for ``local-cluster``."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _get_process_temp_dir().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return TemporaryDirectory(prefix="fleetmill-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that yields a ``new_scratch_path`` directory and deletes it on exit."""
    return StoragePath(spark, new_scratch_path(spark, prefix)).temporary_folder()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use for results that several later steps read."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, divided_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a large or wide DataFrame as Parquet, for compression and column and partition pruning."""
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, "table"), divided_by
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted when the context exits."""
    with scratch_dir(spark, "scratch") as base_dir:
        yield lambda df: _write_and_read_back(df, f"{base_dir}/{uuid.uuid4().hex}")


def _write_and_read_back(
    df: DataFrame, path: str, divided_by: Sequence[str] = ()
) -> DataFrame:
    df.write.partitionBy(*divided_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(as_pattern(path))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    return spark.createDataFrame([], schema).where(lit(False))


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that stops later filters from being pushed into column expressions.

    Spark pushes a filter below a projection by inlining the expressions it references. For a column parsed from
    text, this prunes nothing at the scan and repeats the parsing for every comparison. Passing each row through a
    generator prevents the pushdown and stays in the same whole-stage codegen stage. Select the needed columns first.
    """
    return df.select(inline(array(struct("*"))))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item in a thread pool, so one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
