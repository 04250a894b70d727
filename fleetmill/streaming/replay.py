"""Backfill a streaming job by replaying historical data into its feeds in batches, oldest first."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetmill.incremental.loads import BACKFILL_LOADS, cut_into_loads
from fleetmill.operators.ordering import add_row_numbers
from fleetmill.sources.folders import unpack_files
from fleetmill.workspace import run_concurrently

QueryStarter = Callable[[], StreamingQuery]


def replay_tables(
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    feed_dir: str,
    start_query: QueryStarter,
) -> None:
    """Replay raw tables in batches ordered by ``arrival_col``, running the query to completion after each batch."""
    spark = next(iter(tables.values())).sparkSession
    for load in cut_into_loads(list(tables.values()), arrival_col):
        dfs_by_path = {
            f"{feed_dir}/{name}": load.rows_of(df) for name, df in tables.items()
        }
        run_concurrently(
            spark,
            lambda item: item[1].write.mode("append").parquet(item[0]),
            dfs_by_path.items(),
        )
        start_query().awaitTermination()


def replay_files(
    archive_df: DataFrame,
    drop_dir: str,
    start_query: QueryStarter,
    num_batches: int = BACKFILL_LOADS,
) -> None:
    """Replay archived files in batches ordered by file name, running the query to completion after each batch."""
    file_names_df = add_row_numbers(
        archive_df.select("file_name"), ["file_name"], "file_no"
    )
    num_files = file_names_df.count()
    batch_boundaries = [
        num_files * batch_no // num_batches for batch_no in range(1, num_batches + 1)
    ]
    pending_df = archive_df
    for last_file in sorted(
        file_names_df.where(col("file_no").isin(batch_boundaries)).collect(),
        key=lambda row: row.file_no,
    ):
        unpack_files(
            pending_df.where(col("file_name") <= last_file.file_name), drop_dir
        )
        pending_df = archive_df.where(col("file_name") > last_file.file_name)
        start_query().awaitTermination()
