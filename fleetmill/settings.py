"""Business codes and parameters shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

# Work-order classes in the maintenance system.
CORRECTIVE = "PMM1"
PREVENTIVE = "PMM2"

# Truck states reported in the event feed.
UNPLANNED_STOP = "PARADA_NO_PROGRAMADA"
PLANNED_STOP = "PARADA_PROGRAMADA"
RUNNING = "MARCHA"

# Export types: weighbridge trips and work orders.
USAGE = "usage"
ORDERS = "orders"


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of years. Dates outside it are treated as data entry errors or placeholders."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not 1 <= self.first <= self.last <= 9999:
            raise ValueError(
                f"{self.first} to {self.last} is not a range of calendar years"
            )

    def holds(self, year: Column) -> Column:
        return year.between(self.first, self.last)


PLAUSIBLE_YEARS = YearRange(2000, 2100)
