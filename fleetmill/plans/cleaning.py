"""Cleaning jobs: conform raw records and profile how each distinct manually entered value is parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmill.functions import dates, numbers, periods, text
from fleetmill.operators.dedupe import deduplicate_records, summarize_versions
from fleetmill.plans.fleet import FleetDataset


def conform_haulage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse haulage records into typed columns: equipment key, date, period and tonnage."""
    return FleetDataset(spark, data_dir).trips("tiquete")


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse work-order rows into typed columns: equipment key, class, start, end, period and duration in whole days."""
    return FleetDataset(spark, data_dir).order_rows("orden", "loaded_at")


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order, with standardized codes, duration in hours and a failure flag."""
    return FleetDataset(spark, data_dir).latest_orders()


def standardize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trip's operating time to hours and its distance to kilometres."""
    trips = FleetDataset(spark, data_dir).measured_trips("tiquete")
    return trips.select("tiquete", "equipo", "fecha", "horas_operacion", "km")


def dedupe_haulage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate haulage records and count the copies of each."""
    return deduplicate_records(FleetDataset(spark, data_dir).raw("haulage_records"))


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row of each order, unmodified, with the order's exported row count."""
    return summarize_versions(
        FleetDataset(spark, data_dir).raw("work_orders"),
        ["orden"],
        exported_rows=F.count("*"),
    )


def canonical_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw truck code in the haulage and order sources to its canonical join key."""
    return FleetDataset(spark, data_dir).code_spellings()


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string in the haulage and order sources. Unparseable values yield null."""
    cells = FleetDataset(spark, data_dir).cells(
        "raw_text", ["fecha_de_movimiento"], ["fecha_inicio", "fecha_fin"]
    )
    value_counts = _count_by_value(cells, "raw_text", "n_cells").withColumn(
        "parsed", dates.parse_date(col("raw_text"))
    )
    return value_counts.select(
        "raw_text", "parsed", *dates.year_and_month("parsed"), "n_cells"
    )


def split_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month and year from each distinct posting-month string."""
    period = periods.split_period(col("mes"))
    value_counts = _count_by_value(
        FleetDataset(spark, data_dir).raw("work_orders"), "mes", "n_rows"
    )
    return value_counts.select(
        "mes", period["month"].alias("month"), period["year"].alias("year"), "n_rows"
    )


def month_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct posting-month string as a Spanish or English month name or a plain month number."""
    value_counts = _count_by_value(
        FleetDataset(spark, data_dir).raw("work_orders"), "mes", "n_rows"
    )
    return value_counts.select(
        "mes", periods.month_from_name(col("mes")).alias("month"), "n_rows"
    )


def repair_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct posting-year string, returning the year before and after restoring a missing zero."""
    value_counts = _count_by_value(
        FleetDataset(spark, data_dir).raw("work_orders"), "ano", "n_rows"
    )
    parsed = value_counts.withColumn("written", numbers.to_whole_number(col("ano")))
    return parsed.select(
        "ano", "written", periods.repair_year(col("written")).alias("year"), "n_rows"
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct weight, time, distance or cost string as a number."""
    cells = FleetDataset(spark, data_dir).cells(
        "raw_text", ["peso_neto", "operacion", "distancia"], ["costo"]
    )
    value_counts = _count_by_value(cells, "raw_text", "n_cells")
    return value_counts.select(
        "raw_text", numbers.to_number(col("raw_text")).alias("number"), "n_cells"
    )


def normalize_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw order class to its normalized value."""
    value_counts = _count_by_value(
        FleetDataset(spark, data_dir).raw("work_orders"), "clase_de_orden", "n_rows"
    )
    return value_counts.select(
        "clase_de_orden",
        text.normalize_class(col("clase_de_orden")).alias("clase"),
        "n_rows",
    )


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from work-order descriptions to support accent-insensitive search."""
    orders = FleetDataset(spark, data_dir).raw("work_orders")
    return orders.select(
        "orden", "loaded_at", text.fold_accents(col("texto")).alias("texto")
    )


def _count_by_value(cells: DataFrame, column: str, count: str) -> DataFrame:
    """Count rows per distinct non-null value of a column, so that each value is parsed only once."""
    return cells.dropna(subset=column).groupBy(column).agg(F.count("*").alias(count))
