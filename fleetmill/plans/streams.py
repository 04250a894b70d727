"""Backfills for the streaming jobs: the raw tables are replayed through a stream into a new store.

The query stops after each batch of replayed input and resumes from its checkpoint. To process live feeds instead,
start one of ``STREAMS`` with a trigger interval.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmill.sources.store import TableStore
from fleetmill.sources.tables import read_table
from fleetmill.streaming import facts, service, stops, workbooks
from fleetmill.streaming.replay import replay_files, replay_tables
from fleetmill.workspace import scratch_dir

# Live streaming jobs. Each takes the source directory, the target store and the trigger interval.
STREAMS = {
    "workbook_ingest": workbooks.start_workbook_ingest,
    "clean_fact": facts.start_clean_fact,
    "tonnes_since_service": service.start_tonnes_since_service,
    "daily_stops": stops.start_daily_stops,
    "stop_bursts": stops.start_stop_bursts,
}


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived workbooks into a landing directory, and ingest their typed records exactly once."""
    store = TableStore(spark)
    with scratch_dir(spark, "drop") as landing_dir:
        start_query = partial(workbooks.start_workbook_ingest, landing_dir, store)
        replay_files(
            read_table(spark, data_dir, "workbook_files"), landing_dir, start_query
        )
    return store.read(workbooks.RECORDS).drop("sheet_name")


def stream_clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean monthly fact table from the trip and order streams."""
    return _replay_exports(spark, data_dir, facts.start_clean_fact).read(
        facts.CLEAN_FACT
    )


def stream_tonnes_since_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each truck's tonnage since its last preventive service from the trip and order streams."""
    return _replay_exports(spark, data_dir, service.start_tonnes_since_service).read(
        service.TONNES_SINCE_SERVICE
    )


def stream_daily_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each truck's stops per day from the event stream, handling duplicate and late-arriving events."""
    return _replay_events(spark, data_dir, stops.start_daily_stops).read(
        stops.DAILY_STOPS
    )


def stream_stop_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a truck has three or more unplanned stops with gaps of at most one hour."""
    return _replay_events(spark, data_dir, stops.start_stop_bursts).read(stops.ALERTS)


def _replay_exports(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> TableStore:
    return _replay(
        spark, data_dir, ["haulage_records", "work_orders"], "loaded_at", start
    )


def _replay_events(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> TableStore:
    return _replay(spark, data_dir, ["machine_events"], "received_at", start)


def _replay(
    spark: SparkSession,
    data_dir: str,
    names: list[str],
    arrival: str,
    start: Callable[..., StreamingQuery],
) -> TableStore:
    store = TableStore(spark)
    tables = {name: read_table(spark, data_dir, name) for name in names}
    with scratch_dir(spark, "feeds") as feed_dir:
        replay_tables(tables, arrival, feed_dir, partial(start, feed_dir, store))
    return store
