"""Root resolution for parent-child hierarchies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from fleetmill.operators.joins import join_dimension, salted_join
from fleetmill.workspace import materialize


def resolve_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's ``root`` and ``depth``; both are null if the node is in a cycle or leads into one.

    A node is a root if its parent is null or not in ``nodes``. Each iteration advances every unresolved node to its
    ancestor's ancestor (pointer jumping), so the iteration count is logarithmic in the depth. If an iteration resolves
    nothing, the remaining nodes are unresolvable. ``nodes`` is read several times and should be materialized.
    """
    node_ids = nodes.select(col(node_col).alias("ancestor"))
    edges = nodes.select(
        col(node_col).alias("child"), col(parent_col).alias("ancestor")
    ).dropna()
    edges = salted_join(edges, node_ids, ["ancestor"], "left_semi", spread_by="child")
    edges = materialize(
        edges.withColumns({"depth": lit(1).cast("long"), "settled": lit(False)})
    )

    resolved_batches: list[DataFrame] = []
    while True:
        edges = materialize(
            _advance_ancestors(
                edges, reduce(DataFrame.unionByName, resolved_batches, edges)
            )
        )
        statuses = {row.settled for row in edges.select("settled").distinct().collect()}
        if statuses != {True, False}:
            break
        resolved_batches.append(edges.where("settled"))
        edges = edges.where("not settled")

    ancestors = reduce(
        DataFrame.unionByName, resolved_batches, edges
    ).withColumnRenamed("child", node_col)
    is_root = col("settled").isNull()
    return nodes.join(ancestors, node_col, "left").select(
        *nodes.columns,
        when(is_root, col(node_col))
        .when(col("settled"), col("ancestor"))
        .alias("root"),
        when(is_root, 0).when(col("settled"), col("depth")).cast("int").alias("depth"),
    )


def _advance_ancestors(unresolved: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one pointer-jumping step. An ancestor with no outgoing edge is a root."""
    next_hops = edges.select(
        col("child").alias("ancestor"),
        struct("ancestor", "depth", "settled").alias("onward"),
    )
    return join_dimension(
        unresolved, next_hops, ["ancestor"], spread_by="child"
    ).select(
        "child",
        coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + zeroifnull("onward.depth")).alias("depth"),
        coalesce("onward.settled", lit(True)).alias("settled"),
    )
