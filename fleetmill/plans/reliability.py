"""Reliability jobs: truck failure rates, downtime and leading indicators of failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmill.operators import downtime, failures, lifetimes, sketches, stops
from fleetmill.operators import reliability as indicators
from fleetmill.plans.fleet import FleetDataset


def mtbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each truck's mean time between failures, in calendar hours."""
    return indicators.mtbf(FleetDataset(spark, data_dir).latest_orders())


def mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each truck's mean and maximum time to repair."""
    return indicators.mttr(FleetDataset(spark, data_dir).latest_orders())


def corrective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each truck's corrective order rate with the fleet-wide rate."""
    return indicators.corrective_rate(FleetDataset(spark, data_dir).latest_orders())


def reliability(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = indicators.DEFAULT_HORIZONS_HOURS,
) -> DataFrame:
    """Estimate each truck's probability of running without failure for each horizon (default: day, week and month)."""
    return indicators.reliability(
        FleetDataset(spark, data_dir).latest_orders(), horizons
    )


def cost_by_failure_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and average repair cost per failure type."""
    return indicators.cost_by_failure_type(
        FleetDataset(spark, data_dir).latest_orders()
    )


def approx_repair_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of repair hours per failure type."""
    return sketches.estimate_repair_quantiles(
        FleetDataset(spark, data_dir).latest_orders()
    )


def downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each truck's overlapping orders into continuous downtime episodes."""
    return downtime.downtime_episodes(FleetDataset(spark, data_dir).latest_orders())


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each truck's monthly availability: the percentage of time outside downtime episodes."""
    return downtime.compute_monthly_availability(downtime_episodes(spark, data_dir))


def haulage_during_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downtime episodes during which the weighbridge recorded trips for the same truck."""
    return downtime.haulage_during_downtime(
        downtime_episodes(spark, data_dir), FleetDataset(spark, data_dir).trips()
    )


def failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the components that account for 80% of the failures at each workshop."""
    return failures.failure_pareto(FleetDataset(spark, data_dir).latest_orders())


def repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repeat failures of the same truck and component within 30 days, and who did the previous repair."""
    return failures.repeat_failures(FleetDataset(spark, data_dir).latest_orders())


def usage_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trips, tonnes, operating hours and kilometres between each truck's consecutive failures."""
    fleet = FleetDataset(spark, data_dir)
    return failures.usage_between_failures(
        fleet.latest_orders(), fleet.measured_trips()
    )


def preventive_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each preventive service to the truck's next failure."""
    return failures.preventive_effectiveness(
        FleetDataset(spark, data_dir).latest_orders()
    )


def unplanned_stop_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of unplanned stops per truck and month from machine events."""
    return stops.unplanned_stop_hours(
        FleetDataset(spark, data_dir).raw("machine_events")
    )


def stops_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failure was preceded by unplanned stops in the previous three days."""
    fleet = FleetDataset(spark, data_dir)
    return stops.stops_before_failure(
        fleet.latest_orders(), fleet.raw("machine_events")
    )


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each component's survival probability by number of days since its last failure."""
    return lifetimes.survival_curve(
        lifetimes.component_spells(FleetDataset(spark, data_dir).latest_orders())
    )


def weibull_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution per component to distinguish early failures from wear-out and estimate 30-day reliability."""
    return lifetimes.fit_weibull(
        lifetimes.component_spells(FleetDataset(spark, data_dir).latest_orders())
    )
