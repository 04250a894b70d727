"""Data quality checks: rows dropped by cleaning, export validation and source reconciliation."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from fleetmill.functions.dates import calendar_months_between
from fleetmill.functions.equipment import equipment_key, has_equipment_key, truck_number
from fleetmill.functions.numbers import total
from fleetmill.functions.periods import has_valid_period, period_start
from fleetmill.operators.conform import conform_orders, conform_trips
from fleetmill.operators.dedupe import LINEAGE_COLUMNS, flag_possible_duplicates
from fleetmill.operators.facts import is_productive
from fleetmill.operators.joins import salted_join
from fleetmill.operators.roles import resolve_role_columns
from fleetmill.settings import PLAUSIBLE_YEARS, USAGE, YearRange
from fleetmill.workspace import (
    block_filter_pushdown,
    materialize,
    materialize_to_parquet,
)

STATUS_KEPT = "kept"
CLEANING_STATUSES = ("bad_period", "no_tonnage", "no_name", STATUS_KEPT)
LATE_AFTER_MONTHS = 2


class ControlTotalError(RuntimeError):
    """Raised when control totals do not match, meaning rows were lost or duplicated during processing."""


def check_control_total(description: str, expected: int, actual: int) -> None:
    if actual != expected:
        raise ControlTotalError(f"{description}: expected {expected}, found {actual}")


def add_cleaning_status(
    monthly_df: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Add a cleaning status (``fate``) to each fact row: the first rule that drops it, or 'kept'."""
    status = (
        when(~has_valid_period(years), "bad_period")
        .when(~is_productive(), "no_tonnage")
        .when(~has_equipment_key(), "no_name")
        .otherwise(STATUS_KEPT)
    )
    return monthly_df.withColumn("fate", status)


def summarize_by_cleaning_status(status_df: DataFrame) -> DataFrame:
    """Total the fact rows, trips, orders and tonnes per cleaning status, with zeros for statuses without rows."""
    totals = status_df.groupBy("fate").agg(
        count("*").alias("fact_rows"),
        count_if(col("om_total") > 0).alias("rows_with_orders"),
        F.sum("dias_registros").alias("haulage_rows"),
        F.sum("om_total").alias("order_rows"),
        F.sum("om_pmm1").alias("corrective_rows"),
        total("toneladas_total").alias("toneladas"),
    )
    all_statuses = status_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(CLEANING_STATUSES))).alias("fate")
    )
    return all_statuses.join(totals, "fate", "left").fillna(0)


def count_active_rows(fact_df: DataFrame) -> DataFrame:
    """Return a single row counting the fact rows with orders and those with tonnage."""
    return fact_df.agg(*_activity_aggregates())


def _activity_aggregates() -> list[Column]:
    return [
        count_if(col("om_total") > 0).alias("rows_with_orders"),
        count_if(is_productive()).alias("rows_with_tonnage"),
    ]


def compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute one row of control totals per published table. Order and tonnage totals are null where not applicable."""

    def compute_table_totals(name: str) -> DataFrame:
        aggregates = [
            count("*").alias("n_rows"),
            count_distinct("equipo").alias("n_equipment"),
        ]
        if "toneladas_total" in tables[name].columns:
            aggregates += [
                *_activity_aggregates(),
                total("toneladas_total").alias("toneladas"),
            ]
        return tables[name].agg(lit(name).alias("table_name"), *aggregates)

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(compute_table_totals, tables),
    )


class ValidationResult(NamedTuple):
    """An export's validation ``report`` per file and sheet, and its ``quarantine`` of invalid rows."""

    report: DataFrame
    quarantine: DataFrame


def validate_export(
    raw_df: DataFrame, kind: str, years: YearRange = PLAUSIBLE_YEARS
) -> ValidationResult:
    """Validate a raw export.

    Valid, unique rows are reduced to counts map-side. Only the remaining rows are shuffled with their raw values:
    possible duplicates for exact comparison, and invalid rows for the quarantine, which lists all ``reasons`` and
    the number of ``copies`` for each record.
    """
    records_df = flag_possible_duplicates(raw_df, "may_repeat").withColumn(
        "record", struct(*raw_df.columns)
    )
    if kind == USAGE:
        conform = conform_trips
        bad_measure = zeroifnull("toneladas") <= 0
    else:
        conform = conform_orders
        bad_measure = zeroifnull("dias_om") < 0
    error_conditions = {
        "unnamed": ~has_equipment_key(),
        "bad_period": ~has_valid_period(years),
        "bad_measure": bad_measure,
    }
    is_late = (
        calendar_months_between(period_start(years), col("loaded_at"))
        >= LATE_AFTER_MONTHS
    )
    flagged_df = (
        conform(
            records_df,
            ["record", "may_repeat", *LINEAGE_COLUMNS],
            resolve_role_columns(raw_df, kind),
        )
        .withColumns({**error_conditions, "late": is_late})
        .withColumn("quarantined", greatest(*error_conditions))
    )

    source_cols = ["origen_file", "origen_hoja"]
    flag_cols = [*error_conditions, "quarantined", "late"]
    copies = col("copies")
    record = col("record")
    is_quarantined = col("quarantined")
    dedupe_key = when(is_quarantined | col("may_repeat"), record).alias("record")
    counts_df = flagged_df.groupBy(*source_cols, *flag_cols, dedupe_key).agg(
        count("*").alias("copies")
    )
    duplicate_count = when(record.isNotNull(), copies - 1).otherwise(0)
    validated_df = materialize_to_parquet(
        counts_df.withColumns(
            {"repeated": duplicate_count, "record": when(is_quarantined, record)}
        )
    )
    report = validated_df.groupBy(lit(kind).alias("source"), *source_cols).agg(
        F.sum(copies).alias("n_rows"),
        *(
            F.sum(when(col(flag), copies).otherwise(0)).alias(flag)
            for flag in flag_cols
        ),
        F.sum("repeated").alias("repeated"),
    )
    reasons = array_compact(
        array(*(when(col(reason), reason) for reason in error_conditions))
    )
    return ValidationResult(
        report,
        validated_df.where("quarantined").select(
            "record.*", reasons.alias("reasons"), "copies"
        ),
    )


def code_spellings(codes: DataFrame) -> DataFrame:
    """Return each distinct ``raw_code`` with its equipment key and row count. The key is computed once per spelling."""
    code_counts = codes.groupBy("raw_code").agg(count("*").alias("n_rows"))
    return code_counts.select(
        "raw_code", equipment_key(col("raw_code")).alias("equipo"), "n_rows"
    )


def find_key_conflicts(spellings: DataFrame) -> DataFrame:
    """Find (equipment key, truck number) pairs where a key maps to several numbers, or a number to several keys."""
    pairs = materialize(
        block_filter_pushdown(
            spellings.withColumn("truck_number", truck_number(col("raw_code")))
        )
        .dropna(subset="truck_number")
        .groupBy("equipo", "truck_number")
        .agg(F.sum("n_rows").alias("n_rows"), F.min("raw_code").alias("example"))
    )
    # A hot key such as 'TRACTOMULA' can cover the whole fleet, so aggregate and join instead of using a window.
    numbers_per_key = pairs.groupBy("equipo").agg(count("*").alias("numbers_in_key"))
    keys_per_number = pairs.groupBy("truck_number").agg(
        count("*").alias("keys_of_number")
    )
    joined_df = salted_join(
        pairs, numbers_per_key, ["equipo"], spread_by="truck_number"
    )
    joined_df = salted_join(
        joined_df,
        keys_per_number,
        ["truck_number"],
        spread_by="equipo",
        counted_in=pairs,
    )
    return joined_df.where("numbers_in_key > 1 or keys_of_number > 1")


def reconcile_sources(
    monthly_df: DataFrame, trucks: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Count each truck's rows per source, and its months with haulage only, orders only, or both."""
    has_trips = col("dias_registros").isNotNull()
    has_orders = col("om_total") > 0
    is_valid_period = has_valid_period(years)
    activity_df = (
        monthly_df.where(has_equipment_key())
        .groupBy("equipo")
        .agg(
            F.sum("dias_registros").alias("haulage_rows"),
            F.sum("om_total").alias("order_rows"),
            count_if(is_valid_period & has_trips & has_orders).alias("months_both"),
            count_if(is_valid_period & has_trips & ~has_orders).alias(
                "months_haulage_only"
            ),
            count_if(is_valid_period & ~has_trips & has_orders).alias(
                "months_orders_only"
            ),
        )
    )
    row_count_cols = ["haulage_rows", "order_rows", "master_rows"]
    month_count_cols = ["months_both", "months_haulage_only", "months_orders_only"]
    joined_df = activity_df.join(trucks, "equipo", "full").fillna(
        0, row_count_cols + month_count_cols
    )
    return joined_df.select("equipo", *row_count_cols, "activo_id", *month_count_cols)
