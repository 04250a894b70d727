"""Deduplicate redelivered and versioned records. Both are reduced map-side, so hot keys don't skew the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

LINEAGE_COLUMNS = ("origen_file", "origen_hoja", "loaded_at")
# Maximum size of the duplicate-row Bloom filter in 64-bit words, regardless of row count.
BLOOM_FILTER_WORDS = 2**20


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str = "loaded_at"
) -> DataFrame:
    """Return the entire row with the highest ``version_col`` for each key, including its null values.

    Spark runs this as a top-1 per key within each input task, so a task shuffles at most one row per key.
    Unlike an aggregate over a struct, it still allows downstream column pruning.
    """
    latest_first = Window.partitionBy(*keys).orderBy(desc(version_col))
    return (
        df.withColumn("_recency", row_number().over(latest_first))
        .where("_recency = 1")
        .drop("_recency")
    )


def summarize_versions(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str = "loaded_at",
    **aggregations: Column,
) -> DataFrame:
    """Like ``get_latest_versions``, with aggregations over all versions that replace or add columns."""
    latest = max_by(struct(*df.drop(*keys, *aggregations).columns), version_col).alias(
        "_newest"
    )
    grouped = df.groupBy(*keys).agg(
        latest, *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    return grouped.select("*", "_newest.*").select(
        *dict.fromkeys([*df.columns, *aggregations])
    )


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate on all non-lineage columns, adding each record's copy count and first and last load times."""
    return df.groupBy(
        *(name for name in df.columns if name not in LINEAGE_COLUMNS)
    ).agg(
        count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def flag_possible_duplicates(
    df: DataFrame, flag_col: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Add a ``flag_col`` that is true for all duplicate rows and a few false positives. Only hashes are shuffled.

    Repeated hashes go into a blocked Bloom filter, each setting three bits of one word. Its size is bounded,
    so it can be broadcast. The false positive rate rises as the filter fills, but there are no false negatives.
    """
    hashed = df.withColumn("_hash", xxhash64(*df.columns))
    row_hash = col("_hash")
    word_index = pmod(row_hash, lit(num_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
            for offset in (46, 52, 58)
        )
    )
    duplicate_hashes = hashed.groupBy(row_hash).count().where("count > 1")
    bloom_filter = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = hashed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return probed.select(
        *df.columns,
        col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag_col),
    )
