"""Train/test splits of the panel."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from fleetmill.operators.ordering import add_row_numbers
from fleetmill.operators.panel import PANEL_KEY

TRAIN, TEST = "train", "test"


def temporal_split(
    panel_df: DataFrame,
    train_share: float = 0.9,
    min_periods: int = 10,
    fallback_share: float = 0.8,
) -> DataFrame:
    """Add ``cutoff`` and ``split``, holding out the latest months. Short histories fall back to a positional split.

    The distinct months are collected eagerly, so ``panel_df`` should be stored or materialized.
    """
    # Safe to collect on the driver: there is only one date per month.
    periods = sorted(
        row.periodo for row in panel_df.select("periodo").distinct().collect()
    )
    if len(periods) < min_periods:
        return positional_split(
            panel_df.withColumn("cutoff", lit(None).cast("date")), fallback_share
        ).drop("row_index")
    cutoff = lit(periods[_floor_share(len(periods), train_share)])
    return panel_df.withColumns(
        {"cutoff": cutoff, "split": _split_label(col("periodo") < cutoff)}
    )


def positional_split(panel_df: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Add ``row_index`` and ``split``, holding out the last rows in truck order (in effect, whole trucks)."""
    indexed_df = add_row_numbers(panel_df, PANEL_KEY, "row_index", start=0)
    return indexed_df.withColumn(
        "split",
        _split_label(col("row_index") < _floor_share(indexed_df.count(), train_share)),
    )


def get_train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(col("split") == TRAIN)


def get_held_out_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(col("split") == TEST)


def _split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def _floor_share(count: int, share: float) -> int:
    """Return ``floor(count * share)``, using exact arithmetic to avoid floating-point error."""
    if not 0 <= share < 1:
        raise ValueError(
            f"The training share must be at least 0 and below 1, not {share}"
        )
    return int(count * Fraction(str(share)))
