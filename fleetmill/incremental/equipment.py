"""Incremental loads of the equipment dimension. Surrogate keys never change once assigned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmill.functions.equipment import has_equipment_key
from fleetmill.operators.conform import conform_orders, conform_trips
from fleetmill.operators.ordering import add_row_numbers
from fleetmill.sources.store import TableSpec, TableStore
from fleetmill.workspace import block_filter_pushdown, materialize

# Nearly every load touches every active truck, so partitioning this table would not save any work.
EQUIPMENT_TABLE = TableSpec(
    "equipment",
    "equipo string, equipo_id bigint, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz",
)


def upsert_equipment(
    store: TableStore, haulage_df: DataFrame, orders_df: DataFrame
) -> None:
    """Insert new trucks with the next sequential IDs, in first-seen order, and update existing trucks."""
    occurrences_df = (
        conform_trips(haulage_df, ["loaded_at"])
        .select("equipo", "loaded_at")
        .unionByName(
            conform_orders(orders_df, ["loaded_at"]).select("equipo", "loaded_at")
        )
    )
    incoming_df = (
        block_filter_pushdown(occurrences_df)
        .where(has_equipment_key())
        .select(
            "equipo",
            col("loaded_at").alias("first_loaded_at"),
            col("loaded_at").alias("last_loaded_at"),
        )
    )
    trucks_df = materialize(
        store.read(EQUIPMENT_TABLE)
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("equipo")
        .agg(
            F.max("equipo_id").alias("equipo_id"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
    max_id = trucks_df.agg(F.max("equipo_id")).first()[0] or 0
    new_trucks_df = add_row_numbers(
        trucks_df.where("equipo_id is null"),
        ["first_loaded_at", "equipo"],
        "equipo_id",
        max_id + 1,
    )
    with store.transaction():
        store.replace(
            EQUIPMENT_TABLE,
            trucks_df.where("equipo_id is not null").unionByName(new_trucks_df),
        )
