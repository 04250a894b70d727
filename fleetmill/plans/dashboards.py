"""Dashboard jobs: trends, rankings, workshop workload, the star schema and the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmill.operators import sketches, star, trends, workload
from fleetmill.operators.quality import check_control_total
from fleetmill.plans.fleet import FleetDataset
from fleetmill.sources.store import TableStore


def fleet_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fleet tonnage, orders and corrective rate, with trailing 12-month and year-to-date metrics."""
    return trends.fleet_monthly_kpis(FleetDataset(spark, data_dir).clean_months())


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each truck's runs of months without tonnage, and count the maintenance orders in those periods."""
    return trends.idle_spells(FleetDataset(spark, data_dir).months())


def worst_equipment_by_year(
    spark: SparkSession, data_dir: str, top: int = 10, min_active_months: int = 6
) -> DataFrame:
    """Return each year's trucks with the most corrective orders per tonne, as candidates for overhaul."""
    return trends.worst_equipment_by_year(
        FleetDataset(spark, data_dir).clean_months(), top, min_active_months
    )


def failure_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare corrective orders per tonne across truck models and ages."""
    fleet = FleetDataset(spark, data_dir)
    return trends.failure_rate_by_age(fleet.clean_months(), fleet.trucks())


def equipment_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per valid truck with all its KPIs."""
    fleet = FleetDataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    tables = fleet.fact_tables()
    store.publish(
        {
            "scorecard": trends.equipment_scorecard(
                tables.fct_mes_equipo_clean, fleet.latest_orders()
            )
        }
    )
    return store.read("scorecard")


def orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by truck, year and month, with all subtotals for drill-down."""
    return workload.orders_rollup(FleetDataset(spark, data_dir).latest_orders())


def orders_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each truck's order counts by class with the previous year."""
    return workload.orders_year_over_year(FleetDataset(spark, data_dir).latest_orders())


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and still open orders per workshop and day."""
    return workload.order_backlog(FleetDataset(spark, data_dir).latest_orders())


def notice_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the response time from fault notice to order start, by month and priority."""
    fleet = FleetDataset(spark, data_dir)
    return workload.notice_response(fleet.raw("failure_notices"), fleet.latest_orders())


def order_family_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve follow-up orders to their root order, and sum the cost of each order hierarchy."""
    return workload.order_family_costs(FleetDataset(spark, data_dir).latest_orders())


def star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order fact table with vehicle, component, workshop and date dimensions, and return them joined."""
    fleet = FleetDataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    tables = star.build_star_schema(fleet.latest_orders(), fleet.trucks())
    store.publish(tables)
    published_tables = {name: store.read(name) for name in tables}
    check_control_total(
        "Ids of the fact that are missing from their dimension",
        0,
        star.count_orphan_keys(published_tables),
    )
    return star.join_star_schema(published_tables)


def approx_payload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each truck's approximate payload quantiles with its rated capacity to detect overloading."""
    fleet = FleetDataset(spark, data_dir)
    return sketches.estimate_payload_quantiles(fleet.trips(), fleet.trucks())


def approx_active_equipment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish compact monthly sketches, and use them to estimate active trucks and truck-days at each rollup level."""
    store = TableStore(spark, output_dir)
    store.publish(
        {
            "activity_sketches": sketches.build_activity_sketches(
                FleetDataset(spark, data_dir).trips()
            )
        }
    )
    return sketches.estimate_activity(store.read("activity_sketches"))
