"""Shared pipeline stages used as input by most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode

from fleetmill.model.splits import temporal_split
from fleetmill.operators import conform, facts, orders, quality
from fleetmill.operators.corrections import NO_CORRECTIONS, Corrections
from fleetmill.operators.dedupe import deduplicate_records, summarize_versions
from fleetmill.operators.panel import LABEL, PANEL_KEY, build_panel
from fleetmill.operators.register import registered_trucks
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange
from fleetmill.sources.tables import read_table
from fleetmill.workspace import materialize


@dataclass(frozen=True)
class FleetDataset:
    """Provides the records in one data directory at each pipeline stage, from raw tables to training data."""

    spark: SparkSession
    data_dir: str
    years: YearRange = PLAUSIBLE_YEARS
    corrections: Corrections = NO_CORRECTIONS

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def cells(
        self, output_column: str, haulage_columns: list[str], order_columns: list[str]
    ) -> DataFrame:
        """Union the values of the given haulage and order columns into a single column."""
        haulage_values = self.raw("haulage_records").select(
            explode(array(*haulage_columns)).alias(output_column)
        )
        return haulage_values.union(
            self.raw("work_orders").select(explode(array(*order_columns)))
        )

    def code_spellings(self) -> DataFrame:
        return quality.code_spellings(self.cells("raw_code", ["tractor"], ["equipo"]))

    def trips(self, *passthrough_columns: str) -> DataFrame:
        return conform.conform_trips(
            self.raw("haulage_records"),
            passthrough_columns,
            corrections=self.corrections,
        )

    def measured_trips(self, *passthrough_columns: str) -> DataFrame:
        return conform.conform_trips_with_units(
            self.raw("haulage_records"), self.raw("unit_factors"), passthrough_columns
        )

    def order_rows(self, *passthrough_columns: str) -> DataFrame:
        """Return all exported work-order rows, conformed but not deduplicated."""
        return conform.conform_orders(
            self.raw("work_orders"), passthrough_columns, corrections=self.corrections
        )

    @cached_property
    def unrepeated(self) -> tuple[DataFrame, DataFrame]:
        """Deduplicated trips and the latest row per order, both conformed, with the raw row count in ``copies``."""
        trips = deduplicate_records(self.raw("haulage_records"))
        trips = conform.conform_trips(trips, ["copies"], corrections=self.corrections)
        latest_order_rows = summarize_versions(
            self.order_rows("orden", "loaded_at"), ["orden"], copies=count("*")
        )
        return materialize(trips), materialize(latest_order_rows)

    def latest_orders(self) -> DataFrame:
        return orders.latest_orders(self.raw("work_orders"), self.years)

    def trucks(self) -> DataFrame:
        return registered_trucks(self.raw("equipment_master"))

    def months(self) -> DataFrame:
        """Return the monthly fact table without ids, avoiding a sort and a join for jobs that don't need them."""
        return facts.aggregate_monthly_measures(self.trips(), self.order_rows())

    def clean_months(self) -> DataFrame:
        return facts.clean_months(self.months(), self.years)

    def fact_tables(self, drop_repeats: bool = False) -> facts.FactTables:
        trips, order_rows = (
            self.unrepeated if drop_repeats else (self.trips(), self.order_rows())
        )
        return facts.FactTables(trips, order_rows, self.years)

    def panel(self) -> DataFrame:
        return build_panel(self.clean_months())

    def split_panel(self, *columns: str) -> DataFrame:
        """Materialize the panel and split it by time. If ``columns`` are given, keep only those, the key and the label."""
        panel = self.panel()
        return temporal_split(
            materialize(
                panel.select(*dict.fromkeys([*PANEL_KEY, LABEL, *columns]))
                if columns
                else panel
            )
        )
