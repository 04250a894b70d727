"""Dashboard metrics derived from the monthly fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    day,
    desc,
    explode,
    floor,
    lit,
    month,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from fleetmill.functions.dates import calendar_months_between
from fleetmill.functions.numbers import total
from fleetmill.operators.downtime import downtime_episodes, compute_overall_availability
from fleetmill.operators.facts import filter_named, filter_valid_period, is_productive
from fleetmill.operators.joins import null_safe_join
from fleetmill.operators.reliability import compute_truck_indicators
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange
from fleetmill.workspace import materialize


def _corrective_per_kilotonne() -> Column:
    return try_divide(col("om_pmm1") * 1000, "toneladas").alias("pmm1_per_kt")


def fleet_monthly_kpis(clean_fact: DataFrame) -> DataFrame:
    """Compute monthly fleet totals, the trailing 12-month corrective rate and year-to-date tonnage."""
    monthly_totals = clean_fact.groupBy(col("periodo").alias("source")).agg(
        count("*").alias("n_equipment"),
        total("toneladas_total").alias("toneladas"),
        F.sum("om_total").alias("om_total"),
        F.sum("om_pmm1").alias("om_pmm1"),
    )
    # Each month contributes to itself and the next 11 calendar months, even if some months have no data.
    exploded = monthly_totals.withColumn("age", explode(sequence(lit(0), lit(11))))
    monthly_columns = ("n_equipment", "toneladas", "om_total", "om_pmm1")
    trailing = exploded.groupBy(add_months("source", "age").alias("periodo")).agg(
        *(
            F.max(when(col("age") == 0, col(name))).alias(name)
            for name in monthly_columns
        ),
        try_divide(F.sum("om_pmm1"), F.sum("om_total")).alias("corrective_rate_12m"),
        total(when(month("source") + col("age") <= 12, col("toneladas"))).alias(
            "toneladas_ytd"
        ),
    )
    return trailing.dropna(subset="n_equipment").select(
        "periodo",
        *monthly_columns,
        try_divide("om_pmm1", "om_total").alias("corrective_rate"),
        _corrective_per_kilotonne(),
        "corrective_rate_12m",
        "toneladas_ytd",
    )


def idle_spells(
    monthly_fact: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Find runs of months without tonnage between a truck's productive months. Expects the uncleaned fact table."""
    preceding_window = (
        Window.partitionBy("equipo")
        .orderBy("periodo")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    productive_month = when(is_productive(), col("periodo"))
    valid_months = filter_named(filter_valid_period(monthly_fact, years)).withColumn(
        "stopped", F.max(productive_month).over(preceding_window)
    )

    idle_count_columns = {
        "haulage_rows": "dias_registros",
        "om_total": "om_total",
        "om_pmm1": "om_pmm1",
    }
    idle_sums = {
        name: F.sum(when(~is_productive(), col(column)))
        for name, column in idle_count_columns.items()
    }
    gaps = valid_months.groupBy("equipo", "stopped").agg(
        F.max(productive_month).alias("resumed"),
        *(zeroifnull(idle_sum).alias(name) for name, idle_sum in idle_sums.items()),
    )
    return gaps.select(
        "equipo",
        add_months("stopped", 1).alias("first_month"),
        add_months("resumed", -1).alias("last_month"),
        (calendar_months_between(col("stopped"), col("resumed")) - 1).alias("n_months"),
        *idle_count_columns,
    ).where("n_months > 0")


def worst_equipment_by_year(
    clean_fact: DataFrame, top_n: int = 10, min_active_months: int = 6
) -> DataFrame:
    """Return each year's ``top_n`` trucks by corrective orders per 1,000 tonnes.

    Spark applies the rank limit in each task before the shuffle, so no single task receives all of a year's trucks.
    """
    yearly = clean_fact.groupBy("year", "equipo").agg(
        count("*").alias("active_months"),
        total("toneladas_total").alias("toneladas"),
        F.sum("om_pmm1").alias("om_pmm1"),
    )
    eligible = yearly.where(
        (col("active_months") >= min_active_months) & (col("om_pmm1") > 0)
    )
    rank = row_number().over(
        Window.partitionBy("year").orderBy(desc("pmm1_per_kt"), "equipo")
    )
    return (
        eligible.select("*", _corrective_per_kilotonne())
        .select(
            "year",
            rank.alias("rank"),
            "equipo",
            "active_months",
            "toneladas",
            "om_pmm1",
            "pmm1_per_kt",
        )
        .where(col("rank") <= top_n)
    )


def failure_rate_by_age(clean_fact: DataFrame, trucks: DataFrame) -> DataFrame:
    """Compute corrective orders per 1,000 tonnes by truck model and completed years in service."""
    in_service_date = col("fecha_alta")
    completed_months = calendar_months_between(in_service_date, col("periodo")) - (
        day(in_service_date) > 1
    ).cast("int")
    age = when(completed_months >= 0, floor(completed_months / 12)).cast("int")
    per_truck = (
        null_safe_join(clean_fact, trucks, ["equipo"])
        .groupBy("modelo", age.alias("age_years"), "equipo")
        .agg(
            count("*").alias("truck_months"),
            total("toneladas_total").alias("toneladas"),
            F.sum("om_pmm1").alias("om_pmm1"),
            count_if(col("om_pmm1") > 0).alias("failing_months"),
        )
    )
    cohorts = per_truck.groupBy("modelo", "age_years").agg(
        count("*").alias("n_equipment"),
        F.sum("truck_months").alias("truck_months"),
        total("toneladas").alias("toneladas"),
        F.sum("om_pmm1").alias("om_pmm1"),
        (F.sum("failing_months") / F.sum("truck_months")).alias("failing_share"),
    )
    return cohorts.select(
        *cohorts.columns[:-1], _corrective_per_kilotonne(), "failing_share"
    )


def equipment_scorecard(clean_fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per valid truck with its tonnage, MTBF, MTTR, availability and cost."""
    orders = materialize(
        orders.select("equipo", "clase", "inicio", "fin", "horas", "costo", "falla")
    )
    haulage_totals = clean_fact.groupBy("equipo", "equipo_id").agg(
        count("*").alias("active_months"), total("toneladas_total").alias("toneladas")
    )
    scorecard = (
        haulage_totals.join(compute_truck_indicators(orders), "equipo", "left")
        .join(compute_overall_availability(downtime_episodes(orders)), "equipo", "left")
        .fillna({"failures": 0, "availability_pct": 100.0, "total_cost": 0.0})
    )
    return scorecard.select(
        "equipo",
        "equipo_id",
        "active_months",
        "toneladas",
        "failures",
        "mtbf_hours",
        "mttr_hours",
        "corrective_rate",
        "availability_pct",
        "total_cost",
        try_divide("total_cost", "toneladas").alias("cost_per_tonne"),
    )
