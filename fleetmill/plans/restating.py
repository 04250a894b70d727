"""Restatement jobs: show how the fact table changes after deduplication, after corrections, and across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fleetmill.functions.dates import DATE_FORMAT_RULES
from fleetmill.functions.equipment import numbered_key
from fleetmill.operators import history
from fleetmill.operators.corrections import Corrections
from fleetmill.operators.facts import (
    MONTH_KEY,
    FactTables,
    clean_months,
    aggregate_monthly_measures,
)
from fleetmill.operators.quality import check_control_total
from fleetmill.operators.sheets import conform_sheets, split_trips_and_orders
from fleetmill.plans.fleet import FleetDataset
from fleetmill.plans.publishing import build_dashboard_tables
from fleetmill.settings import ORDERS
from fleetmill.sources.store import TableStore
from fleetmill.sources.tables import read_table

# Corrections identified by auditing the depots' sheets.
DEPOT_CORRECTIONS = Corrections(
    roles={ORDERS: {"date": "fecha_creacion", "year": "mes__ano"}},
    key=numbered_key,
    date_forms=tuple(DATE_FORMAT_RULES.values()),
)


def deduplicated_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six tables without duplicate trips or superseded orders, and count the rows removed per truck-month."""
    fleet = FleetDataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    for name, deduplicated_df in zip(
        ("haulage_records", "work_orders"), fleet.unrepeated
    ):
        total_copies = deduplicated_df.agg(F.sum("copies")).first()[0] or 0
        check_control_total(
            f"Kept and removed rows of {name}", fleet.raw(name).count(), total_copies
        )
    store.publish(build_dashboard_tables(fleet.fact_tables(drop_repeats=True)))

    clean_fact_df = store.read("fct_mes_equipo_clean")
    raw_counts_df = fleet.months().select(
        *MONTH_KEY, struct("dias_registros", "om_total").alias("raw")
    )
    return clean_fact_df.join(raw_counts_df, list(MONTH_KEY)).select(
        *clean_fact_df.columns,
        (col("raw.dias_registros") - col("dias_registros")).alias("trips_removed"),
        (col("raw.om_total") - col("om_total")).alias("orders_removed"),
    )


def restate_with_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corrections: Corrections = DEPOT_CORRECTIONS,
) -> DataFrame:
    """Publish the clean fact table from the uploaded sheets with analyst corrections, and compare it with the original."""
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows").drop("sheet_name")
    store = TableStore(spark, output_dir)
    corrected_facts = FactTables(
        *split_trips_and_orders(conform_sheets(sheet_rows_df, corrections))
    )
    store.publish({"fct_mes_equipo_clean": corrected_facts.fct_mes_equipo_clean})
    original_df = clean_months(
        aggregate_monthly_measures(
            *split_trips_and_orders(conform_sheets(sheet_rows_df))
        )
    )
    return history.compare_restated_fact(
        original_df, store.read("fct_mes_equipo_clean")
    )


def fact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every historical version of each truck-month, so that any past report can be reproduced."""
    fleet = FleetDataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    history_df = history.fact_history(
        fleet.trips("loaded_at"), fleet.order_rows("orden", "loaded_at")
    )
    store.publish({"fact_history": history_df})
    return store.read("fact_history")
