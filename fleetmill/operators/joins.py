"""Joins between a large table and a smaller lookup or dimension table.

Most lookup tables grow with the fleet, so their size is always checked before adding a broadcast hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 10_000
ROWS_PER_SALT = 10_000
MAX_SALT_BUCKETS = 2048
MAX_SALTED_KEYS = 2048


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys``, treating null keys as equal."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    counted_in: DataFrame | None = None,
    count_column: str | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` with salting to handle skewed join keys in ``rows``.

    The rows of each hot key are distributed across salt buckets by hashing ``spread_by``, and the key's rows in
    ``lookup`` are replicated once per bucket. Only the bucket counts of the most frequent keys are broadcast;
    other keys are too infrequent to cause skew and join unsalted. Detecting hot keys takes one scan of the keys
    in ``counted_in``, which defaults to ``rows`` but can be a cheaper DataFrame with the same keys. If it is
    pre-aggregated, ``count_column`` names the column that holds its row counts.
    """
    num_buckets = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALT_BUCKETS))
    by_key = (rows if counted_in is None else counted_in).groupBy(
        xxhash64(*keys).alias("_key")
    )
    key_counts = by_key.agg(F.sum(count_column or lit(1)).alias("count"))
    hot_keys = (
        key_counts.where(num_buckets > 1)
        .orderBy(desc("count"), "_key")
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(hot_keys.select("_key", num_buckets.alias("_salts")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_count = df.join(salt_counts, xxhash64(*keys) == col("_key"), "left")
        return with_count.withColumn("_salt", salt).drop("_key", "_salts")

    # Hash the partition id too, so duplicate rows also spread across buckets. A retried task assigns the same salts.
    salt_count = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(spread_by, spark_partition_id()), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    return null_safe_join(
        add_salt(rows, row_salt), add_salt(lookup, all_salts), [*keys, "_salt"], how
    ).drop("_salt")


def join_dimension(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join ``lookup`` if it is within the session's broadcast threshold; otherwise use ``salted_join``.

    Spark estimates a derived table's size from its source, so it would shuffle all ``rows`` before detecting that
    the table fits in memory. The size check scans ``lookup``, which should be materialized or stored.
    """
    row_bytes = octet_length(struct("*").cast("string")) + 8 * (len(lookup.columns) + 1)
    lookup_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    if lookup_bytes <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold():
        return null_safe_join(rows, broadcast(lookup), keys, how)
    return salted_join(
        rows, lookup, keys, how, spread_by=spread_by, counted_in=counted_in
    )


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of at most ``max_rows`` rows. Larger ones use a shuffle join."""
    return (
        broadcast(lookup) if lookup.limit(max_rows + 1).count() <= max_rows else lookup
    )
