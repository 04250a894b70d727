"""Deduplication of the asset register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from fleetmill.functions.equipment import equipment_key, has_equipment_key
from fleetmill.operators.dedupe import summarize_versions
from fleetmill.workspace import block_filter_pushdown


def registered_trucks(master_df: DataFrame) -> DataFrame:
    """Return the latest registration per equipment key, with the number of registrations in ``master_rows``."""
    keyed_df = block_filter_pushdown(
        master_df.withColumn("equipo", equipment_key(col("equipo")))
    ).where(has_equipment_key())
    return summarize_versions(keyed_df, ["equipo"], "activo_id", master_rows=count("*"))
