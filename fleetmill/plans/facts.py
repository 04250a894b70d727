"""Transform jobs: the monthly fact table, its dimension and detail tables, and the labelled panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmill.operators import facts
from fleetmill.operators.panel import build_panel, build_sorted_panel
from fleetmill.plans.fleet import FleetDataset
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tonnage and count haulage records per truck and month."""
    return facts.aggregate_monthly_usage(FleetDataset(spark, data_dir).trips())


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, corrective and preventive orders per truck and month, and average their duration."""
    return facts.aggregate_monthly_orders(FleetDataset(spark, data_dir).order_rows())


def join_usage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join the monthly usage and order aggregates. Nulls indicate a truck-month missing from one source."""
    return facts.join_usage_orders(
        monthly_usage(spark, data_dir), monthly_orders(spark, data_dir)
    )


def monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine haulage and maintenance into one row per truck and month, before any cleaning."""
    return FleetDataset(spark, data_dir).fact_tables().fct_mes_equipo


def clean_fact(
    spark: SparkSession, data_dir: str, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Filter the fact table to rows with a valid period, an equipment key and positive tonnage."""
    return FleetDataset(spark, data_dir, years).fact_tables().fct_mes_equipo_clean


def equipment_dimension(
    spark: SparkSession, data_dir: str, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Return the trucks in the clean fact table with their ids."""
    return FleetDataset(spark, data_dir, years).fact_tables().dim_equipos


def maintenance_detail(
    spark: SparkSession, data_dir: str, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Return all work-order rows for the trucks in the clean fact table."""
    return FleetDataset(spark, data_dir, years).fact_tables().mantenimiento_detalle


def ml_table(
    spark: SparkSession, data_dir: str, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Build the sorted panel of labelled clean truck-months, with lag features from the previous productive month."""
    return build_sorted_panel(clean_fact(spark, data_dir, years))


def ml_table_unclean(
    spark: SparkSession, data_dir: str, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Build the labelled panel over all valid periods, so that months spent entirely in maintenance are retained."""
    return build_panel(monthly_fact(spark, data_dir), years)
