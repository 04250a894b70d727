"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "score",
    "size",
    "words",
    "key",
    "start",
    "found",
    "spans",
    "count",
    "weight",
    "block",
    "text_key",
    "item_id",
    "toxic",
    "leaf",
    "vector",
    "pattern",
    "host",
    "match",
    "license",
    "position",
)
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)


def create_df_with_extra_columns(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with extra columns whose names could collide with an operator's internal columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_random_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "nu", "pe", "ra"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).fetchall()
