"""Column expressions and small DataFrame helpers for documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from fleetmill.operators.joins import broadcast_if_small

# Each key is one or two numbers, so the broadcast is at most tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses ``lower``, which is equivalent there and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def deterministic_random(*columns: Column | str, seed: int) -> Column:
    """Hash ``columns`` and ``seed`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, size: int, random_col: Column) -> DataFrame:
    """Sample up to ``size`` rows with the lowest ``random_col``, a ``deterministic_random`` value.

    Rows far above the expected cutoff are filtered out before the sort.
    """
    candidates_df = df.where(random_col * df.count() < 1.2 * size + 100)
    return candidates_df.orderBy(random_col).limit(size)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df``, which should be cheap to read twice.

    A small key set is broadcast to avoid shuffling ``df``.
    """
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``: the complement of ``semi_join``."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    # Use explicit conditions because joining on column names would move the join keys to the front.
    join_conditions = [
        col(f"candidate.{name}") == col(f"listed.{name}") for name in keys_df.columns
    ]
    return df.alias("candidate").join(
        broadcast_if_small(keys_df, MAX_BROADCAST_KEYS).alias("listed"),
        join_conditions,
        how,
    )
