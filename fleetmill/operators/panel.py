"""The panel dataset of labels and lag features used for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, zeroifnull

from fleetmill.operators.facts import filter_valid_period
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange

LABEL = "y_pmm1"
PANEL_KEY = ("equipo", "periodo")
LAGGED_MEASURES = ("toneladas_total", "om_total", "om_pmm1", "om_pmm2", "dias_om_prom")


def lag_name(measure: str, steps: int = 1) -> str:
    return f"{measure}_lag{steps}"


def label_corrective(monthly_df: DataFrame) -> DataFrame:
    """Label a month 1 if the truck had a corrective order in it."""
    return monthly_df.withColumn(LABEL, (col("om_pmm1") > 0).cast("int"))


def add_lags(
    monthly_df: DataFrame, measures: Sequence[str] = LAGGED_MEASURES, steps: int = 1
) -> DataFrame:
    """Lag each measure by ``steps`` rows per truck, regardless of calendar gaps. Missing or null lags become 0.

    A truck has at most one row per calendar month, so a plain window is safe from skew.
    """
    truck_window = Window.partitionBy("equipo").orderBy("periodo")
    return monthly_df.withColumns(
        {
            lag_name(name, steps): zeroifnull(lag(name, steps).over(truck_window)).cast(
                "double"
            )
            for name in measures
        }
    )


def build_panel(monthly_df: DataFrame, years: YearRange = PLAUSIBLE_YEARS) -> DataFrame:
    """Add the label and lag features to a fact table. For an uncleaned table, use all rows with a valid period."""
    valid_period_df = (
        monthly_df
        if "periodo" in monthly_df.columns
        else filter_valid_period(monthly_df, years)
    )
    return add_lags(label_corrective(valid_period_df))


def build_sorted_panel(
    monthly_df: DataFrame, years: YearRange = PLAUSIBLE_YEARS
) -> DataFrame:
    """Build the panel sorted by truck and month. One range shuffle serves both the lag window and the sort."""
    return build_panel(monthly_df.repartitionByRange("equipo"), years).orderBy(
        *PANEL_KEY
    )
