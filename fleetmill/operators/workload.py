"""Workshop workload metrics: order rollups, backlog, response times and order hierarchy costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    grouping_id,
    lead,
    lit,
    posexplode,
    try_divide,
    when,
)

from fleetmill.functions.dates import (
    day_sequence,
    hours_between,
    month_start,
    parse_date,
)
from fleetmill.functions.equipment import has_equipment_key
from fleetmill.functions.numbers import total
from fleetmill.functions.text import standard_code
from fleetmill.operators.facts import MONTH_KEY, ORDER_COUNTS
from fleetmill.operators.hierarchy import resolve_roots
from fleetmill.operators.joins import null_safe_join, salted_join
from fleetmill.operators.orders import null_if_implausible, is_corrective, is_preventive
from fleetmill.operators.quantiles import exact_median
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange
from fleetmill.workspace import materialize


def _order_counts() -> list[Column]:
    return [
        count("*").alias("om_total"),
        count_if(is_corrective()).alias("om_pmm1"),
        count_if(is_preventive()).alias("om_pmm2"),
    ]


def orders_rollup(orders: DataFrame) -> DataFrame:
    """Count orders for every grouping set of truck, year and month.

    ``level`` is the grouping id (truck = 4, year = 2, month = 1), which distinguishes a subtotal from a null period.
    The cube expands its input eightfold, so orders are pre-aggregated to truck-months.
    """
    monthly_totals = orders.groupBy(*MONTH_KEY).agg(
        *_order_counts(), F.sum("horas").alias("hours"), count("horas").alias("timed")
    )
    totals = monthly_totals.cube(*MONTH_KEY).agg(
        grouping_id().cast("int").alias("level"),
        *(F.sum(name).alias(name) for name in ORDER_COUNTS),
        try_divide(F.sum("hours"), F.sum("timed")).alias("mean_hours"),
    )
    return totals.select("level", *MONTH_KEY, *ORDER_COUNTS, "mean_hours")


def orders_year_over_year(
    orders: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Compare each truck's yearly order counts by class with the previous calendar year."""
    yearly = (
        orders.where(has_equipment_key() & years.holds(col("year")))
        .groupBy("equipo", "year")
        .agg(*_order_counts())
    )
    previous_year_window = (
        Window.partitionBy("equipo").orderBy("year").rangeBetween(-1, -1)
    )
    return yearly.select(
        "equipo",
        "year",
        "om_pmm1",
        "om_pmm2",
        (col("om_total") - col("om_pmm1") - col("om_pmm2")).alias("om_other"),
        "om_total",
        F.max("om_total").over(previous_year_window).alias("prev_total"),
        F.max("om_pmm1").over(previous_year_window).alias("prev_pmm1"),
    ).withColumn(
        "pmm1_change", try_divide(col("om_pmm1") - col("prev_pmm1"), "prev_pmm1")
    )


def order_backlog(orders: DataFrame) -> DataFrame:
    """Count opened, closed and still open orders per workshop and day, up to the latest order start date."""
    valid_orders = orders.where(coalesce("fin", "inicio") >= col("inicio"))
    changes = valid_orders.select(
        "centro_trabajo", posexplode(array("inicio", "fin")).alias("closes", "at")
    )
    daily_changes = materialize(
        changes.dropna(subset="at")
        .groupBy("centro_trabajo", col("at").cast("date").alias("changed_on"))
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
    )
    last_day = daily_changes.where("opened > 0").agg(F.max("changed_on")).scalar()

    # Forward-fill the backlog over days without changes. Each window partition has at most one row per day.
    workshop_window = Window.partitionBy("centro_trabajo").orderBy("changed_on")
    backlog = daily_changes.where(col("changed_on") <= last_day).withColumns(
        {
            "open_orders": F.sum(col("opened") - col("closed")).over(workshop_window),
            "until": date_sub(lead("changed_on").over(workshop_window), 1),
        }
    )
    daily_backlog = backlog.withColumn("until", coalesce("until", last_day)).withColumn(
        "day", explode(day_sequence(col("changed_on"), col("until")))
    )
    is_change_day = col("day") == col("changed_on")
    change_counts = (
        when(is_change_day, col(name)).otherwise(0).alias(name)
        for name in ("opened", "closed")
    )
    return daily_backlog.select("centro_trabajo", "day", *change_counts, "open_orders")


def notice_response(
    notices: DataFrame, orders: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Count fault notices that led to a started order and compute their response times, by month and priority."""
    group_keys = ["periodo", "prioridad"]
    distinct_notices = notices.select(
        "aviso",
        "orden",
        parse_date(col("fecha_aviso")).alias("reported"),
        standard_code(col("prioridad")).alias("prioridad"),
    ).distinct()
    order_starts = orders.select("orden", "inicio", lit(True).alias("known"))
    cleaned_notices = distinct_notices.withColumn(
        "reported", null_if_implausible("reported", years)
    )
    joined = salted_join(
        cleaned_notices, order_starts, ["orden"], spread_by="aviso", counted_in=notices
    )

    wait_hours = when(
        col("inicio") >= col("reported"), hours_between(col("reported"), col("inicio"))
    )
    counts_by_wait = materialize(
        joined.groupBy(
            month_start(col("reported")).alias("periodo"),
            "prioridad",
            wait_hours.alias("wait"),
        ).agg(
            count("*").alias("notices"),
            count_if(col("orden").isNull()).alias("without_order"),
            count_if(col("orden").isNotNull() & col("known").isNull()).alias(
                "unknown_order"
            ),
            count(wait_hours).alias("answered"),
        )
    )
    counts = counts_by_wait.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("notices", "without_order", "unknown_order", "answered")
        ),
        try_divide(F.sum(col("wait") * col("answered")), F.sum("answered")).alias(
            "mean_hours"
        ),
    )
    medians = exact_median(
        counts_by_wait, group_keys, "wait", "answered"
    ).withColumnRenamed("median", "median_hours")
    return null_safe_join(counts, medians, group_keys)


def order_family_costs(orders: DataFrame) -> DataFrame:
    """Resolve each order to its root order, and add the order count and total cost of that hierarchy."""
    nodes = materialize(orders.select("orden", "orden_superior", "costo"))
    resolved = materialize(resolve_roots(nodes, "orden", "orden_superior"))
    hierarchy_totals = (
        resolved.dropna(subset="root")
        .groupBy("root")
        .agg(count("*").alias("family_orders"), total("costo").alias("family_cost"))
    )
    return salted_join(resolved, hierarchy_totals, ["root"], spread_by="orden").select(
        "orden",
        col("root").alias("root_orden"),
        "depth",
        "family_orders",
        "family_cost",
    )
