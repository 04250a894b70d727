"""Audit jobs: reconcile row counts and trace data quality issues to their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmill.functions.equipment import has_equipment_key
from fleetmill.operators import outliers, quality
from fleetmill.operators.dedupe import LINEAGE_COLUMNS
from fleetmill.plans.fleet import FleetDataset
from fleetmill.settings import ORDERS, USAGE
from fleetmill.sources.store import TableStore
from fleetmill.workspace import materialize, run_concurrently, materialize_to_parquet


def qc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean truck-months that have orders, and those that have tonnage."""
    return quality.count_active_rows(FleetDataset(spark, data_dir).clean_months())


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize kept and dropped rows by cleaning rule, check control totals, and write the dropped rows."""
    fleet = FleetDataset(spark, data_dir)
    months_with_status = materialize(quality.add_cleaning_status(fleet.months()))
    totals = materialize(quality.summarize_by_cleaning_status(months_with_status))
    trip_count, order_count = totals.agg(
        F.sum("haulage_rows"), F.sum("order_rows")
    ).first()
    quality.check_control_total(
        "Haulage rows in the fact", fleet.raw("haulage_records").count(), trip_count
    )
    quality.check_control_total(
        "Order rows in the fact", fleet.raw("work_orders").count(), order_count
    )
    TableStore(spark, output_dir).publish(
        {"dropped_months": months_with_status.where(col("fate") != quality.STATUS_KEPT)}
    )
    return totals


def source_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid, late and duplicate rows per export file and sheet, and quarantine the invalid rows."""
    fleet = FleetDataset(spark, data_dir)
    sources = {USAGE: fleet.raw("haulage_records"), ORDERS: fleet.raw("work_orders")}
    usage_result, orders_result = run_concurrently(
        spark, lambda kind: quality.validate_export(sources[kind], kind), sources
    )
    store = TableStore(spark, output_dir)
    store.publish(
        {
            "source_quality": usage_result.report.unionByName(orders_result.report),
            f"quarantine_{USAGE}": usage_result.quarantine,
            f"quarantine_{ORDERS}": orders_result.quarantine,
        }
    )
    report = store.read("source_quality")

    passed_counts = dict(
        report.groupBy("source")
        .agg(F.sum(col("n_rows") - col("quarantined")))
        .collect()
    )
    for kind, raw_df in sources.items():
        quarantined_count = (
            store.read(f"quarantine_{kind}").agg(F.sum("copies")).first()[0] or 0
        )
        quality.check_control_total(
            f"Passed and quarantined {kind} rows",
            raw_df.count(),
            passed_counts.get(kind, 0) + quarantined_count,
        )
    return report


def implausible_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor: float = 10.0,
) -> DataFrame:
    """Quarantine trips whose weight is a high outlier for their truck, and report their impact on monthly tonnage."""
    raw_columns = [
        "tiquete",
        "tractor",
        "fecha_de_movimiento",
        "peso_neto",
        *LINEAGE_COLUMNS,
    ]
    flagged = outliers.flag_weight_outliers(
        materialize_to_parquet(FleetDataset(spark, data_dir).trips(*raw_columns)).where(
            has_equipment_key()
        ),
        factor,
    )
    quarantine = flagged.where("implausible").select(
        *raw_columns, "equipo", "toneladas", "median_t"
    )
    TableStore(spark, output_dir).publish({"quarantine_weights": quarantine})
    return outliers.summarize_outliers_by_month(flagged)


def equipment_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find canonical key conflicts: different trucks sharing one key, or one truck mapped to several keys."""
    return quality.find_key_conflicts(FleetDataset(spark, data_dir).code_spellings())


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources (haulage, maintenance, asset register) contain each truck, and in which months."""
    fleet = FleetDataset(spark, data_dir)
    return quality.reconcile_sources(fleet.months(), fleet.trucks())
