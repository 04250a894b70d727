"""Tonnes hauled since each truck's last preventive service, updated incrementally from trip and order streams.

A batch reads only the partitions that hold its orders and trucks. When a truck's last service changes, later
months are summed from monthly aggregates, and individual trips are read only for the month of the service.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fleetmill.functions.equipment import has_equipment_key
from fleetmill.functions.numbers import total
from fleetmill.incremental.parts import hashed_part, in_order_blocks, month_part
from fleetmill.operators.conform import conform_trips
from fleetmill.operators.dedupe import get_latest_versions
from fleetmill.operators.joins import join_dimension
from fleetmill.operators.orders import (
    null_if_implausible,
    is_preventive,
    parse_order_versions,
)
from fleetmill.sources.store import TableSpec, TableStore
from fleetmill.streaming.runner import start_incremental_query, read_table_stream
from fleetmill.workspace import block_filter_pushdown, materialize

TONNES_SINCE_SERVICE = TableSpec(
    "tonnes_since_service",
    "equipo string, last_service timestamp_ntz, trips bigint, toneladas double",
    lambda: hashed_part("equipo"),
)
# Per truck: one row for each ``month`` with trips, and one for each ``service`` time with its count of ``orders``.
TRUCK_LEDGER = TableSpec(
    "truck_ledger",
    "equipo string, month int, service timestamp_ntz, trips bigint, orders bigint, toneladas double",
    TONNES_SINCE_SERVICE.part,
)
# A corrected order can move a service to an earlier time, so trips are retained to recompute the totals.
TRIP_HISTORY = TableSpec(
    "trip_history",
    "equipo string, fecha timestamp_ntz, toneladas double",
    lambda: month_part(col("fecha")),
)
# Latest version of each order; ``service`` is the start time for preventive orders and null otherwise.
SERVICES = TableSpec(
    "services",
    "orden bigint, loaded_at timestamp_ntz, equipo string, service timestamp_ntz",
)


def start_tonnes_since_service(
    feed_dir: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``TONNES_SINCE_SERVICE``. One query reads both feeds so they commit atomically."""
    haulage_df, orders_df = (
        read_table_stream(store.spark, feed_dir, table)
        for table in ("haulage_records", "work_orders")
    )
    trips_df = block_filter_pushdown(
        conform_trips(haulage_df).select(
            "equipo", null_if_implausible("fecha").alias("fecha"), "toneladas"
        )
    )
    versions_df = parse_order_versions(orders_df).select(
        "orden",
        "loaded_at",
        "equipo",
        when(is_preventive(), col("inicio")).alias("service"),
    )
    combined_df = trips_df.where(
        has_equipment_key() & col("fecha").isNotNull()
    ).unionByName(versions_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        new_trips_df = batch_df.where("fecha is not null").select(*trips_df.columns)
        trip_deltas_df = new_trips_df.withColumns(
            {"month": month_part(col("fecha")), "trips": lit(1)}
        )
        service_deltas_df = _upsert_services(
            store, batch_df.where("fecha is null").select(*versions_df.columns)
        )
        deltas_df = materialize(_merge_ledger_rows(trip_deltas_df, service_deltas_df))
        if partitions := TRUCK_LEDGER.parts_of(deltas_df):
            store.replace(
                TRUCK_LEDGER,
                _merge_ledger_rows(store.read(TRUCK_LEDGER, partitions), deltas_df),
                partitions,
            )
            store.append(TRIP_HISTORY, new_trips_df)
            store.replace(
                TONNES_SINCE_SERVICE,
                _compute_updated_totals(store, partitions, new_trips_df),
                partitions,
            )

    return start_incremental_query(combined_df, store, process_batch, every)


def _upsert_services(store: TableStore, new_versions_df: DataFrame) -> DataFrame:
    """Upsert the latest version of each order and return ledger deltas for the affected partitions.

    Each service counts as -1 before the upsert and +1 after it, so unchanged services cancel out.
    """
    table = in_order_blocks(SERVICES, store, new_versions_df)
    partitions = table.parts_of(new_versions_df)
    previous_df = store.read(table, partitions)
    store.replace(
        table,
        get_latest_versions(previous_df.unionByName(new_versions_df), ["orden"]),
        partitions,
    )
    deltas_df = previous_df.withColumn("orders", lit(-1)).unionByName(
        store.read(table, partitions).withColumn("orders", lit(1))
    )
    return deltas_df.select("equipo", "service", "orders").dropna(subset="service")


def _merge_ledger_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    count_aggs = (zeroifnull(F.sum(name)).alias(name) for name in ("trips", "orders"))
    grouped = left_df.unionByName(right_df, allowMissingColumns=True).groupBy(
        "equipo", "month", "service"
    )
    return grouped.agg(*count_aggs, total("toneladas").alias("toneladas")).where(
        "trips != 0 or orders != 0"
    )


def _compute_updated_totals(
    store: TableStore, partitions: set[int], new_trips_df: DataFrame
) -> DataFrame:
    """Add the new trips to each truck's totals, fully recomputing only trucks whose last service changed."""
    ledger_df = store.read(TRUCK_LEDGER, partitions)
    summary_df = ledger_df.groupBy("equipo").agg(
        F.max("service").alias("last_service"), F.sum("trips").alias("ever")
    )
    previous_totals_df = store.read(TONNES_SINCE_SERVICE, partitions).withColumnRenamed(
        "last_service", "counted_from"
    )
    service_changed = col("trips").isNotNull() & ~col("last_service").eqNullSafe(
        col("counted_from")
    )
    trucks_df = materialize(
        summary_df.where("ever > 0")
        .join(previous_totals_df, "equipo", "left")
        .withColumn("moved", service_changed)
    )
    unchanged_df = trucks_df.where("not moved")
    changed_df = trucks_df.where("moved").select("equipo", "last_service")

    # A null service maps to partition 0, which sorts before every month.
    service_month = month_part(col("last_service"))
    history_df = store.read(
        TRIP_HISTORY, TRIP_HISTORY.parts_of(changed_df.toDF("equipo", "fecha"))
    )
    partial_totals = (
        unchanged_df,
        _get_trips_since_service(new_trips_df, unchanged_df),
        _get_trips_since_service(history_df, changed_df).where(
            month_part(col("fecha")) == service_month
        ),
        ledger_df.join(changed_df, "equipo").where(col("month") > service_month),
        changed_df.withColumns({"trips": lit(0), "toneladas": lit(0.0)}),
    )
    combined_df = reduce(
        DataFrame.union,
        (
            df.select("equipo", "last_service", "trips", "toneladas")
            for df in partial_totals
        ),
    )
    return combined_df.groupBy("equipo", "last_service").agg(
        zeroifnull(F.sum("trips")).alias("trips"), total("toneladas").alias("toneladas")
    )


def _get_trips_since_service(trips_df: DataFrame, trucks_df: DataFrame) -> DataFrame:
    """Return the given trucks' trips at or after their last service, if any, each with a ``trips`` count of 1."""
    joined_df = join_dimension(
        trips_df,
        trucks_df.select("equipo", "last_service"),
        ["equipo"],
        "inner",
        spread_by="fecha",
    )
    return joined_df.where("last_service is null or fecha >= last_service").withColumn(
        "trips", lit(1)
    )
