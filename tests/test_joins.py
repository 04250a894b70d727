"""Tests for broadcast and salted joins, including a skewed join key that covers a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id

from fleetmill.operators.joins import (
    broadcast_if_small,
    join_dimension,
    null_safe_join,
    salted_join,
)
from tests.building import session_settings
from tests.comparing import assert_same_rows, get_query_plan, rows_of


@pytest.mark.parametrize(
    ("how", "hot_key"), [("left", "null"), ("inner", "null"), ("left_semi", "7")]
)
def test_salted_join_preserves_results_and_reduces_skew(
    spark, many_slices, how, hot_key
):
    fact_df = spark.range(300_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    dim_df = spark.range(-1, 900).selectExpr("nullif(id, -1) AS key", "id * 2 AS value")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        joined_df = salted_join(fact_df, dim_df, ["key"], how, spread_by="id")
        assert_same_rows(
            rows_of(joined_df), rows_of(null_safe_join(fact_df, dim_df, ["key"], how))
        )
        max_partition_rows = (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 45_000


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    df = spark.range(5)
    assert broadcast_if_small(df, max_rows=4) is df
    assert broadcast_if_small(df, max_rows=5) is not df


@pytest.mark.parametrize(("width", "is_salted"), [(1, False), (500, True)])
def test_dimension_is_broadcast_only_within_size_threshold(spark, width, is_salted):
    dim_df = spark.range(5).withColumn("text", repeat(lit("x"), width))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = join_dimension(
            spark.range(1000), dim_df, ["id"], "inner", spread_by="id"
        )
        assert ("_salt" in get_query_plan(joined_df), joined_df.count()) == (
            is_salted,
            5,
        )
