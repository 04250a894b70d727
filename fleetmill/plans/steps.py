"""Individual transformation steps exposed as standalone jobs, for debugging how a value is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fleetmill.functions import periods
from fleetmill.operators import facts, panel
from fleetmill.plans.facts import join_usage_orders
from fleetmill.plans.fleet import FleetDataset


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's raw date alongside its derived year and month."""
    raw_cols = "tiquete", "fecha_de_movimiento"
    return (
        FleetDataset(spark, data_dir)
        .trips(*raw_cols)
        .select(*raw_cols, "year", "month")
    )


def resolve_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's raw start date, month and year alongside its resolved period."""
    raw_cols = "orden", "loaded_at", "fecha_inicio", "mes", "ano"
    return (
        FleetDataset(spark, data_dir)
        .order_rows(*raw_cols)
        .select(*raw_cols, "year", "month")
    )


def order_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's raw start and end dates alongside its duration in whole days."""
    raw_cols = "orden", "loaded_at", "fecha_inicio", "fecha_fin"
    return (
        FleetDataset(spark, data_dir).order_rows(*raw_cols).select(*raw_cols, "dias_om")
    )


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined monthly aggregates with missing tonnage and order counts filled with zero."""
    return facts.fill_missing_measures(join_usage_orders(spark, data_dir))


def distinct_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct truck keys in the fact table, including those dropped during cleaning."""
    return facts.distinct_equipment(FleetDataset(spark, data_dir).code_spellings())


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each period in the fact table with its row count and start date, which is null for invalid periods."""
    counts_df = (
        FleetDataset(spark, data_dir)
        .months()
        .groupBy("year", "month")
        .agg(count("*").alias("fact_rows"))
    )
    return counts_df.select(
        "year", "month", periods.period_start().alias("periodo"), "fact_rows"
    )


def filter_valid_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the first cleaning rule to the fact table: the period must be valid."""
    return facts.filter_valid_period(FleetDataset(spark, data_dir).months())


def filter_productive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the second cleaning rule to the fact table: monthly tonnage must be positive."""
    return facts.filter_productive(FleetDataset(spark, data_dir).months())


def filter_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the third cleaning rule to the fact table: the row must have a truck key."""
    return facts.filter_named(FleetDataset(spark, data_dir).months())


def label_corrective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean truck-month's corrective order count alongside its target label."""
    labelled_df = panel.label_corrective(FleetDataset(spark, data_dir).clean_months())
    return labelled_df.select(*panel.PANEL_KEY, "om_pmm1", panel.LABEL)


def lag_features(spark: SparkSession, data_dir: str, steps: int = 1) -> DataFrame:
    """Return the measures for each clean truck-month, lagged by ``steps`` active months."""
    lag_cols = (panel.lag_name(measure, steps) for measure in panel.LAGGED_MEASURES)
    return panel.add_lags(
        FleetDataset(spark, data_dir).clean_months(), steps=steps
    ).select(*panel.PANEL_KEY, *lag_cols)
