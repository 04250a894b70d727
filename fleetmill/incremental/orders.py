"""Incremental loads of the current work orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmill.incremental.parts import in_order_blocks
from fleetmill.operators.dedupe import summarize_versions
from fleetmill.operators.orders import parse_order_versions
from fleetmill.sources.store import TableSpec, TableStore

# Partitioning depends on the fleet size, so always write this table through in_order_blocks.
CURRENT_ORDERS_TABLE = TableSpec(
    "current_orders",
    "orden bigint, equipo string, clase string, inicio timestamp_ntz, fin timestamp_ntz, costo double, "
    "first_loaded_at timestamp_ntz, loaded_at timestamp_ntz",
)


def upsert_orders(store: TableStore, export_df: DataFrame) -> None:
    """Upsert a raw export. Only newer versions replace an order, so late, duplicate and out-of-order loads are safe."""
    versions_df = parse_order_versions(export_df).select(
        "orden",
        "equipo",
        "clase",
        "inicio",
        "fin",
        "costo",
        col("loaded_at").alias("first_loaded_at"),
        "loaded_at",
    )
    table = in_order_blocks(CURRENT_ORDERS_TABLE, store, export_df)
    partitions = table.parts_of(export_df)
    all_versions_df = store.read(table, partitions).unionByName(versions_df)
    merged_df = summarize_versions(
        all_versions_df, ["orden"], first_loaded_at=F.min("first_loaded_at")
    )
    with store.transaction():
        store.replace(table, merged_df, partitions)
