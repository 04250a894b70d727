"""Incremental jobs that update a stored table one load at a time. They resume when rerun on the same ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmill.incremental import equipment, facts, orders
from fleetmill.incremental.loads import cut_into_loads, unapplied_loads
from fleetmill.sources.store import TableStore
from fleetmill.sources.tables import read_table


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the work-order exports into the current orders table, then replay the oldest load, which is a no-op."""
    orders_df = read_table(spark, data_dir, "work_orders")
    store = TableStore(spark, output_dir)
    loads = cut_into_loads([orders_df])
    for load in [*loads, *loads[:1]]:
        orders.upsert_orders(store, load.rows_of(orders_df))
    return store.read(orders.CURRENT_ORDERS_TABLE)


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed exports to the stored monthly fact table, updating any earlier months they affect."""
    store = TableStore(spark, output_dir)
    for haulage_df, orders_df in unapplied_loads(
        store, "exports_in_fact", _read_source_tables(spark, data_dir)
    ):
        facts.refresh_fact(store, haulage_df, orders_df)
    return facts.read_fact(store)


def stable_equipment_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert trucks from new exports into the equipment dimension, preserving existing IDs."""
    store = TableStore(spark, output_dir)
    for haulage_df, orders_df in unapplied_loads(
        store, "exports_in_equipment", _read_source_tables(spark, data_dir)
    ):
        equipment.upsert_equipment(store, haulage_df, orders_df)
    return store.read(equipment.EQUIPMENT_TABLE)


def _read_source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, folder, name)
        for name in ("haulage_records", "work_orders")
    }
