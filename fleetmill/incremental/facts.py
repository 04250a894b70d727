"""Incremental loads of the monthly fact table, which counts every trip and only the latest version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from fleetmill.incremental.parts import in_order_blocks, period_part, year_part
from fleetmill.operators.conform import conform_orders, conform_trips
from fleetmill.operators.dedupe import get_latest_versions
from fleetmill.operators.facts import (
    aggregate_entries,
    ledger_to_measures,
    build_order_entries,
    negate_entries,
    build_trip_entries,
)
from fleetmill.operators.joins import broadcast_if_small
from fleetmill.sources.store import TableSpec, TableStore
from fleetmill.workspace import materialize

_LEDGER_ENTRY_SCHEMA = (
    "equipo string, year int, month int, toneladas_total double, order_days double, "
    "trips bigint, om_total bigint, om_pmm1 bigint, om_pmm2 bigint, timed_orders bigint"
)
LEDGER_TABLE = TableSpec("month_ledger", _LEDGER_ENTRY_SCHEMA, period_part)
# Each haulage export's contribution to the ledger, kept so it can be retracted if the export is reloaded.
COUNTED_TRIPS_TABLE = TableSpec(
    "counted_trips",
    f"loaded_at timestamp_ntz, {_LEDGER_ENTRY_SCHEMA}",
    lambda: year_part(col("loaded_at")),
)
# The version of each order currently in the ledger, kept so it can be retracted when a newer version arrives.
COUNTED_ORDERS_TABLE = TableSpec(
    "counted_orders",
    "orden bigint, loaded_at timestamp_ntz, equipo string, year int, month int, clase string, dias_om double",
)


def refresh_fact(
    store: TableStore, haulage_df: DataFrame, orders_df: DataFrame
) -> None:
    """Merge complete raw exports into the fact table, rewriting only the affected months.

    Exports may arrive out of order. An export with a known ``loaded_at`` replaces its earlier load, so this is idempotent.
    """

    def apply_deltas(ledger_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return aggregate_entries(ledger_df.unionByName(deltas_df)).where(
            "trips + om_total > 0"
        )

    with store.transaction():
        store.merge(
            LEDGER_TABLE,
            aggregate_entries(
                _record_trips_and_get_deltas(store, haulage_df).unionByName(
                    _record_orders_and_get_deltas(store, orders_df)
                )
            ),
            apply_deltas,
        )


def read_fact(store: TableStore) -> DataFrame:
    return ledger_to_measures(store.read(LEDGER_TABLE))


def _record_trips_and_get_deltas(store: TableStore, haulage_df: DataFrame) -> DataFrame:
    """Upsert each export's totals into ``counted_trips`` and return the deltas to apply to the ledger."""
    incoming_df = materialize(
        aggregate_entries(
            build_trip_entries(conform_trips(haulage_df, ["loaded_at"]), ["loaded_at"]),
            ["loaded_at"],
        )
    )
    partitions = COUNTED_TRIPS_TABLE.parts_of(incoming_df)
    load_times_df = broadcast_if_small(incoming_df.select("loaded_at").distinct())
    existing_df = store.read(COUNTED_TRIPS_TABLE, partitions)
    store.replace(
        COUNTED_TRIPS_TABLE,
        existing_df.join(load_times_df, "loaded_at", "left_anti").unionByName(
            incoming_df
        ),
        partitions,
    )
    return incoming_df.unionByName(
        negate_entries(existing_df.join(load_times_df, "loaded_at", "left_semi"))
    ).drop("loaded_at")


def _record_orders_and_get_deltas(store: TableStore, orders_df: DataFrame) -> DataFrame:
    """Upsert the latest order versions into ``counted_orders`` and return the deltas to apply to the ledger."""
    versions_df = conform_orders(orders_df, ["orden", "loaded_at"]).drop(
        "inicio", "fin"
    )
    incoming_df = materialize(get_latest_versions(versions_df, ["orden"]))
    order_table = in_order_blocks(COUNTED_ORDERS_TABLE, store, incoming_df)
    partitions = order_table.parts_of(incoming_df)
    existing_df = store.read(order_table, partitions)
    store.replace(
        order_table,
        get_latest_versions(existing_df.unionByName(incoming_df), ["orden"]),
        partitions,
    )

    joined_df = incoming_df.join(
        existing_df.select("orden", struct("*").alias("old")), "orden", "left"
    )
    upserts_df = joined_df.where("old is null or loaded_at > old.loaded_at")
    retractions_df = negate_entries(
        build_order_entries(upserts_df.where("old is not null").select("old.*"))
    )
    return build_order_entries(upserts_df).unionByName(retractions_df)
