"""The truck-month fact table, its cleaning rules and the related dimension and detail tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, struct, try_divide

from fleetmill.functions.equipment import has_equipment_key
from fleetmill.functions.numbers import total
from fleetmill.functions.periods import has_valid_period, period_start
from fleetmill.operators.joins import null_safe_join, salted_join
from fleetmill.operators.ordering import add_row_numbers
from fleetmill.operators.orders import is_corrective, is_preventive
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange
from fleetmill.workspace import block_filter_pushdown, materialize

MONTH_KEY = ("equipo", "year", "month")
USAGE_MEASURES = ("toneladas_total", "dias_registros")
ORDER_COUNTS = ("om_total", "om_pmm1", "om_pmm2")
ORDER_MEASURES = (*ORDER_COUNTS, "dias_om_prom")

# Ledger entries hold the measures in additive form, with each mean stored as a sum and a count. They can be
# re-aggregated, which allows a stored fact table to be updated incrementally with each load.
LEDGER_AMOUNTS = ("toneladas_total", "order_days")
LEDGER_COUNTS = ("trips", *ORDER_COUNTS, "timed_orders")


class FactTables:
    """The four output tables of a transform run, under their published names. Trips are scanned only once."""

    NAMES = (
        "dim_equipos",
        "fct_mes_equipo",
        "fct_mes_equipo_clean",
        "mantenimiento_detalle",
    )

    def __init__(
        self, trips: DataFrame, orders: DataFrame, years: YearRange = PLAUSIBLE_YEARS
    ) -> None:
        self._orders = orders
        self._months = materialize(aggregate_monthly_measures(trips, orders))
        self._clean = clean_months(self._months, years)

    @cached_property
    def _ids(self) -> DataFrame:
        """Surrogate keys, assigned before cleaning so that an id refers to the same truck in all four tables."""
        return add_row_numbers(
            distinct_equipment(self._months), ["equipo"], "equipo_id"
        )

    @property
    def dim_equipos(self) -> DataFrame:
        return prune_dimension(self._ids, self._clean)

    @property
    def fct_mes_equipo(self) -> DataFrame:
        return attach_equipment_id(self._months, self._ids)

    @property
    def fct_mes_equipo_clean(self) -> DataFrame:
        return attach_equipment_id(self._clean, self._ids)

    @property
    def mantenimiento_detalle(self) -> DataFrame:
        return maintenance_detail(self._orders, self._months, self._clean)


def aggregate_monthly_measures(trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate tonnage, trips, order counts and mean order duration per truck and month. Supports streaming.

    A union followed by one aggregation takes one shuffle; aggregating each input and joining would take four.
    """
    return ledger_to_measures(aggregate_entries(build_ledger_entries(trips, orders)))


def build_ledger_entries(trips: DataFrame, orders: DataFrame) -> DataFrame:
    return build_trip_entries(trips).unionByName(build_order_entries(orders))


def build_trip_entries(trips: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Build one ledger entry per trip. The count columns in ``also`` are passed through to the fact table."""
    parsed = block_filter_pushdown(trips.select(*MONTH_KEY, "toneladas", *also))
    return parsed.select(
        *_entry_columns(toneladas_total=col("toneladas"), trips=lit(1)), *also
    )


def build_order_entries(orders: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Build one ledger entry per order, passing through the columns in ``also``."""
    entry_cols = _entry_columns(
        om_total=lit(1),
        om_pmm1=is_corrective(),
        om_pmm2=is_preventive(),
        order_days=col("dias_om"),
        timed_orders=col("dias_om").isNotNull(),
    )
    return block_filter_pushdown(
        orders.select(*MONTH_KEY, "clase", "dias_om", *also)
    ).select(*entry_cols, *also)


def _entry_columns(**measures: Column) -> list[Column]:
    """Return the columns of a ledger entry, defaulting omitted measures to 0."""
    return [
        *map(col, MONTH_KEY),
        *(
            measures.get(name, lit(0)).cast("double").alias(name)
            for name in LEDGER_AMOUNTS
        ),
        *(
            measures.get(name, lit(0)).cast("long").alias(name)
            for name in LEDGER_COUNTS
        ),
    ]


def negate_entries(entries: DataFrame) -> DataFrame:
    """Negate every measure, producing retractions of the given entries."""
    return entries.withColumns(
        {name: -col(name) for name in (*LEDGER_AMOUNTS, *LEDGER_COUNTS)}
    )


def aggregate_entries(entries: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum entries by truck-month and ``extra_keys``. Null periods and the empty key '' form their own groups."""
    count_cols = entries.drop(*MONTH_KEY, *extra_keys, *LEDGER_AMOUNTS).columns
    return entries.groupBy(*MONTH_KEY, *extra_keys).agg(
        *(total(name).alias(name) for name in LEDGER_AMOUNTS),
        *(F.sum(name).alias(name) for name in count_cols),
    )


def ledger_to_measures(ledger: DataFrame) -> DataFrame:
    """Convert aggregated entries to fact rows. ``dias_registros`` counts trips and is null if there are none."""
    return ledger.select(
        *MONTH_KEY,
        "toneladas_total",
        nullifzero("trips").alias("dias_registros"),
        *ORDER_COUNTS,
        try_divide("order_days", "timed_orders").alias("dias_om_prom"),
        *ledger.drop(*MONTH_KEY, *LEDGER_AMOUNTS, *LEDGER_COUNTS).columns,
    )


def aggregate_monthly_usage(trips: DataFrame) -> DataFrame:
    """Aggregate the haulage measures per truck and month."""
    return ledger_to_measures(aggregate_entries(build_trip_entries(trips))).select(
        *MONTH_KEY, *USAGE_MEASURES
    )


def aggregate_monthly_orders(orders: DataFrame) -> DataFrame:
    """Aggregate the maintenance measures per truck and month."""
    return ledger_to_measures(aggregate_entries(build_order_entries(orders))).select(
        *MONTH_KEY, *ORDER_MEASURES
    )


def join_usage_orders(usage: DataFrame, orders: DataFrame) -> DataFrame:
    """Full outer join pre-aggregated usage and orders. The measures of an unmatched side are null."""
    # Null struct fields compare as equal, so rows with a null period still match.
    join_key = struct(*MONTH_KEY).alias("key")
    joined = usage.select(join_key, *USAGE_MEASURES).join(
        orders.select(join_key, *ORDER_MEASURES), "key", "full"
    )
    return joined.select("key.*", *USAGE_MEASURES, *ORDER_MEASURES)


def fill_missing_measures(joined: DataFrame) -> DataFrame:
    """Fill null tonnage and order counts with 0. The trip count and mean order duration stay null."""
    return joined.fillna(0, ["toneladas_total", *ORDER_COUNTS])


def is_productive() -> Column:
    return col("toneladas_total") > 0


def filter_valid_period(
    months: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Keep rows with a valid year and month, and add the first day of the month as ``periodo``."""
    return months.where(has_valid_period(years)).withColumn(
        "periodo", period_start(years)
    )


def filter_productive(months: DataFrame) -> DataFrame:
    """Keep months with positive total tonnage."""
    return months.where(is_productive())


def filter_named(rows: DataFrame) -> DataFrame:
    """Keep rows that have an equipment key."""
    return rows.where(has_equipment_key())


def clean_months(months: DataFrame, years: YearRange = PLAUSIBLE_YEARS) -> DataFrame:
    """Keep truck-months with a valid period, positive tonnage and an equipment key."""
    return (
        filter_valid_period(months, years)
        .transform(filter_productive)
        .transform(filter_named)
    )


def distinct_equipment(rows: DataFrame) -> DataFrame:
    return rows.select("equipo").distinct()


def attach_equipment_id(rows: DataFrame, equipment_ids: DataFrame) -> DataFrame:
    """Add ``equipo_id`` as the first column. A truck has only one fact row per month, so no salting is needed."""
    return null_safe_join(rows, equipment_ids, ["equipo"]).select(
        "equipo_id", *rows.columns
    )


def prune_dimension(equipment_ids: DataFrame, clean_fact: DataFrame) -> DataFrame:
    """Keep trucks that appear in the clean fact table. Ids are not reassigned, so they may have gaps."""
    return equipment_ids.join(distinct_equipment(clean_fact), "equipo", "left_semi")


def maintenance_detail(
    orders: DataFrame, months: DataFrame, clean_fact: DataFrame
) -> DataFrame:
    """Return all order rows for trucks in the clean fact table. ``months`` supplies the order counts for salting."""
    detail = block_filter_pushdown(orders.select(*MONTH_KEY, "clase", "dias_om"))
    trucks = distinct_equipment(clean_fact)
    return salted_join(
        detail,
        trucks,
        ["equipo"],
        "left_semi",
        spread_by="month",
        counted_in=months,
        count_column="om_total",
    )
