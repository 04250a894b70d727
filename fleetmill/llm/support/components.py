"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when


def connected_components(
    edges_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node ID in its component.

    ``edges_df`` has two columns of node IDs. Edges are directed from the larger ID to the smaller. Each iteration
    applies pointer jumping to a node's edge to its smallest neighbor, and rewires its other edges to the parents
    of their endpoints. The edge count never grows and path lengths halve, until every component is a star.
    ``checkpoint`` materializes the result of each iteration.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).where("node != root")
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "onward"), "root", "left"
        )
        new_src = when(col("root") == col("lowest"), col("node")).otherwise(
            col("lowest")
        )
        new_dst = coalesce("onward", "root")
        rewired_df = checkpoint(
            joined_df.groupBy(
                greatest(new_src, new_dst).alias("node"),
                least(new_src, new_dst).alias("root"),
            ).agg(
                bool_or((new_src != col("node")) | (new_dst != col("root"))).alias(
                    "changed"
                )
            )
        )
        edges_df = rewired_df.where("node != root").drop("changed")
        if rewired_df.where("changed").isEmpty():
            return edges_df
