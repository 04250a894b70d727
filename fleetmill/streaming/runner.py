"""Shared streaming utilities: file sources with explicit schemas and an exactly-once sink into a table store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetmill.sources.filesystem import StoragePath, as_pattern
from fleetmill.sources.folders import build_stream_reader
from fleetmill.sources.store import TableStore
from fleetmill.sources.tables import SCHEMAS
from fleetmill.workspace import is_local_mode, create_empty_df

# Defaults that the session can override. State grows with the fleet, so RocksDB keeps it off the executor heap.
# No output depends on a watermark, so no-data micro-batches are unnecessary.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_table_stream(spark: SparkSession, feed_dir: str, table_name: str) -> DataFrame:
    """Read Parquet files from ``<feed_dir>/<table_name>`` as a stream, using the raw table's schema."""
    table_dir = StoragePath(spark, f"{feed_dir}/{table_name}").require_folder()
    return (
        build_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(as_pattern(table_dir))
    )


def start_incremental_query(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``process_batch``, which reads them once.

    Each batch runs in one transaction that commits the batch ID with the tables, so a batch replayed after a
    restart is not applied twice. The checkpoint lives in the store's directory, so a store supports only one stream.
    With a ``trigger_interval`` such as '5 minutes', the query keeps running; otherwise it processes all available
    data and stops.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("last_batch", -1):
            # Evaluate the already committed batch anyway, or the streaming state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction():
            store.notes["last_batch"] = batch_id
            # The union moves the batch out of the stream's cloned session, where adaptive query execution is disabled.
            process_batch(
                create_empty_df(store.spark, batch_df.schema).unionByName(batch_df)
            )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.folder}/_progress"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _apply_stream_defaults(stream_df.sparkSession):
        return writer.foreachBatch(process_batch_once).start()


def list_batch_files(store: TableStore) -> DataFrame:
    """Return the URL-encoded ``path`` of every file in the current batch, for a stream that reads one directory.

    Paths are read from the checkpoint's source log because Spark emits no row for an empty file.
    """
    batch_id = store.notes["last_batch"]
    log_paths = (
        StoragePath(
            store.spark, f"{store.folder}/_progress/sources/0/{batch_id}{suffix}"
        )
        for suffix in ("", ".compact")
    )
    log_df = store.spark.read.json(
        as_pattern(next(filter(StoragePath.exists, log_paths))),
        "path string, batchId long",
    )
    return log_df.where(col("batchId") == batch_id).select("path")


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any unset config keys. A query copies them when it starts."""
    defaults = dict(_STREAM_SETTINGS)
    if is_local_mode(spark):
        # State partitions are never coalesced, so Spark's default would commit 200 of them in every batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
