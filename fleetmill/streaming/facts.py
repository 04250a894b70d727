"""Incrementally update the clean monthly fact table from the trip and work order streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetmill.functions.equipment import has_equipment_key
from fleetmill.functions.periods import has_valid_period
from fleetmill.incremental.parts import period_part
from fleetmill.operators.conform import conform_orders, conform_trips
from fleetmill.operators.facts import (
    MONTH_KEY,
    aggregate_entries,
    clean_months,
    build_ledger_entries,
    ledger_to_measures,
)
from fleetmill.sources.store import TableSpec, TableStore
from fleetmill.streaming.runner import start_incremental_query, read_table_stream

CLEAN_FACT = TableSpec(
    "fct_mes_equipo_clean",
    "equipo string, year int, month int, toneladas_total double, dias_registros bigint, "
    "om_total bigint, om_pmm1 bigint, om_pmm2 bigint, dias_om_prom double, periodo date",
    period_part,
)


def start_clean_fact(
    feed_dir: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts into ``CLEAN_FACT`` from the haulage record and work order feeds.

    The state is one row of totals per truck-month. There is no watermark, because a credit note can correct a
    month years later. It can also reduce the month's tonnage to zero, in which case the stored row is deleted.
    """
    haulage_df, orders_df = (
        read_table_stream(store.spark, feed_dir, table)
        for table in ("haulage_records", "work_orders")
    )
    entries_df = build_ledger_entries(
        conform_trips(haulage_df), conform_orders(orders_df)
    )
    monthly_df = ledger_to_measures(
        aggregate_entries(entries_df.where(has_equipment_key() & has_valid_period()))
    )

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(MONTH_KEY), "left_anti").unionByName(
            clean_months(updates_df)
        )

    return start_incremental_query(
        monthly_df,
        store,
        lambda updates_df: store.merge(CLEAN_FACT, updates_df, upsert),
        every,
    )
