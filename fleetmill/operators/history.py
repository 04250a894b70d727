"""Change history of the monthly fact table, across loads and analyst corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, try_divide, when

from fleetmill.functions.numbers import from_millionths, split_millionths
from fleetmill.operators.facts import (
    LEDGER_COUNTS,
    MONTH_KEY,
    ORDER_COUNTS,
    ORDER_MEASURES,
    USAGE_MEASURES,
    aggregate_entries,
    ledger_to_measures,
    build_order_entries,
    negate_entries,
    build_trip_entries,
)
from fleetmill.operators.ordering import SortedGroups, first_after, sum_before
from fleetmill.operators.panel import PANEL_KEY
from fleetmill.workspace import materialize

_MEASURES = (*USAGE_MEASURES, *ORDER_MEASURES)


def fact_history(trips: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each truck-month, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Both inputs must include ``loaded_at``, and the orders also ``orden``. A trip is effective from its load time,
    and an order version until the next one is loaded. A new history row starts when a count or the mean order
    duration changes. Rows are derived from running totals of the deltas, so past snapshots are never recomputed.
    """
    versions = order_rows.select(
        "orden", "loaded_at", *MONTH_KEY, "clase", "dias_om"
    ).distinct()
    versions = (
        SortedGroups(versions, ["orden"], ["loaded_at"])
        .scan(replaced_at=first_after(col("loaded_at")))
        .rows
    )
    additions = materialize(build_order_entries(versions, ["loaded_at", "replaced_at"]))
    retractions = negate_entries(additions.dropna(subset="replaced_at")).withColumn(
        "loaded_at", col("replaced_at")
    )
    entries = build_trip_entries(trips, ["loaded_at"]).unionByName(
        additions.unionByName(retractions).drop("replaced_at")
    )

    deltas = dict(
        zip(("millionths", "remainder"), split_millionths(col("toneladas_total")))
    )
    deltas |= {name: col(name) for name in ("order_days", *LEDGER_COUNTS)}
    totals_before = {name: col(f"{name}_before") for name in deltas}
    totals_after = {name: totals_before[name] + delta for name, delta in deltas.items()}
    has_changed = _measures_struct(totals_before) != _measures_struct(totals_after)
    timeline = (
        SortedGroups(
            aggregate_entries(entries, ["loaded_at"]), MONTH_KEY, ["loaded_at"]
        )
        .scan(**{f"{name}_before": sum_before(delta) for name, delta in deltas.items()})
        .scan(valid_to=first_after(when(has_changed, col("loaded_at"))))
        .rows
    )
    ledger = timeline.where(
        has_changed & (totals_after["trips"] + totals_after["om_total"] > 0)
    ).select(
        *MONTH_KEY,
        col("loaded_at").alias("valid_from"),
        "valid_to",
        from_millionths(totals_after["millionths"], totals_after["remainder"]).alias(
            "toneladas_total"
        ),
        *(totals_after[name].alias(name) for name in ("order_days", *LEDGER_COUNTS)),
    )
    return ledger_to_measures(ledger).select(
        *MONTH_KEY, "valid_from", "valid_to", *_MEASURES
    )


def fact_as_known(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return a snapshot of the monthly fact table at a wall-clock time, given the output of ``fact_history``."""
    as_of_ts = lit(str(as_of)).cast("timestamp_ntz")
    is_effective = (col("valid_from") <= as_of_ts) & (
        col("valid_to").isNull() | (as_of_ts < col("valid_to"))
    )
    return history.where(is_effective).drop("valid_from", "valid_to")


def compare_restated_fact(original: DataFrame, corrected: DataFrame) -> DataFrame:
    """Diff two clean fact tables, returning every truck-month with its corrected measures and ``change`` type."""
    counts = struct("dias_registros", *ORDER_COUNTS)
    joined = corrected.join(
        original.select(*PANEL_KEY, counts.alias("original")), list(PANEL_KEY), "full"
    )
    change_type = (
        when(col("om_total").isNull(), "removed")
        .when(col("original").isNull(), "added")
        .when(col("original") != counts, "recounted")
        .otherwise("same_counts")
    )
    return joined.select(*PANEL_KEY, *_MEASURES, change_type.alias("change"))


def _measures_struct(totals: dict[str, Column]) -> Column:
    counts = (totals[name].alias(name) for name in ("trips", *ORDER_COUNTS))
    return struct(
        *counts,
        try_divide(totals["order_days"], totals["timed_orders"]).alias("mean_days"),
    )
