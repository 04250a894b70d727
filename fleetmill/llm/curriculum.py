"""Mix data sources according to target weights that vary over the course of training.

A source's *schedule* defines its weight at evenly spaced knots from the start of training (position 0) to the end
(position 1), with linear interpolation between them. The schedule's integral determines the source's share of the
budget, and the integral up to a position (the cumulative *demand*) determines how much of that share should be
consumed by then. Each source's documents are put in a seeded random order, repeated for each epoch, and assigned the
position at which demand reaches their midpoint. Sorting all documents by position interleaves the sources in the
scheduled proportions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from fleetmill.llm.support.columns import deterministic_random
from fleetmill.operators.joins import join_dimension, null_safe_join
from fleetmill.operators.ordering import SortedGroups, sum_after, sum_before
from fleetmill.workspace import materialize

# Each source is split into blocks averaging at most this many rows, so no single task processes a whole source.
BLOCK_ROWS = 512


@dataclass(frozen=True)
class Curriculum:
    """Per-source targets and the resulting training order.

    ``targets`` has one row per ``source``, with its ``source_size``, mean ``weight`` and ``target``.

    ``sequence`` has one row per document per epoch in which it is used, range-sorted by ``position``. It contains the
    document's columns, the zero-based ``epoch``, and ``taken``. ``taken`` is the document's size, except in each
    source's last row, where it is truncated to meet the target.
    """

    targets: DataFrame
    sequence: DataFrame


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Order ``docs`` (``doc_id``, ``source``) for training by ``schedules`` (``source``, an array of ``weights``).

    ``size`` is the document size expression and defaults to the word count of ``text``. The budget is ``budget_share``
    times the total size. Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed
    to the other sources by weight. The result depends on ``seed``, but not on row order or partitioning.

    A null source is treated like any other source. Sources without a schedule are excluded, and a source with several
    uses the maximum. Null, negative and non-finite weights are treated as 0. Zero-size documents are excluded, and
    duplicate rows count as separate documents. Ties in position are broken by source. Existing ``epoch``, ``taken``
    and ``position`` columns are overwritten.
    """
    size = greatest(word_count() if size is None else size.cast("long"), lit(0))
    sized_docs = docs.select(
        struct("*").alias("row"), "doc_id", "source", size.alias("size")
    )
    keyed_docs = sized_docs.withColumn(
        "turn", deterministic_random("doc_id", "size", seed=seed)
    )
    block_index = floor(col("turn") * ceil(docs.count() / BLOCK_ROWS)).alias("number")
    keyed_docs = keyed_docs.withColumn("block", struct("source", block_index))

    blocks = materialize(
        keyed_docs.groupBy("block")
        .agg(F.sum("size").alias("size"))
        .select("*", "block.*")
    )
    sources = blocks.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_source_targets(
        null_safe_join(sources, _integrate_schedules(schedules), ["source"]),
        budget_share,
        max_epochs,
    )
    blocks = (
        SortedGroups(blocks, ["source"], ["number"])
        .scan(block_start=sum_before(col("size")))
        .rows
    )
    blocks = join_dimension(
        blocks.drop("size"), targets, ["source"], spread_by="number"
    ).drop("source")

    cumulative_window = (
        Window.partitionBy("block")
        .orderBy("turn", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_offset = (
        col("block_start") + F.sum("size").over(cumulative_window) - col("size")
    )
    docs_with_offsets = keyed_docs.join(blocks, "block").withColumn(
        "start", start_offset
    )

    quota = F.round("target").cast("long")
    last_epoch = call_function(
        "div", quota - 1 - col("start"), col("source_size")
    ).cast("int")
    is_selected = (col("size") > 0) & (col("start") < quota)
    doc_epochs = docs_with_offsets.withColumn(
        "epoch", explode(when(is_selected, F.sequence(lit(0), last_epoch)))
    )
    consumed_size = col("epoch") * col("source_size") + col("start")
    taken_size = least(col("size"), quota - consumed_size)
    new_columns = {
        "epoch": col("epoch"),
        "taken": taken_size,
        "position": _position((consumed_size + taken_size / 2) / quota),
    }

    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    sequence = (
        doc_epochs.select(row.alias("row"))
        .select("row.*")
        .orderBy("position", "source", "doc_id")
    )
    return Curriculum(
        targets.select("source", "source_size", "weight", "target"), sequence
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's cleaned ``weights``, cumulative ``demand`` at each knot, and full integral as ``weight``."""
    raw_weights = F.max(col("weights").cast("array<double>"))
    cleaned_weights = transform(
        raw_weights,
        lambda weight: when((weight > 0) & (weight < float("inf")), weight).otherwise(
            0.0
        ),
    )
    weights = col("weights")
    unique_schedules = (
        schedules.groupBy("source")
        .agg(cleaned_weights.alias("weights"))
        .where(F.size(weights) > 0)
    )
    padded_schedules = unique_schedules.withColumn(
        "weights",
        when(F.size(weights) == 1, concat(weights, weights)).otherwise(weights),
    )

    def integrate_to_knot(weight: Column, knot: Column) -> Column:
        total = aggregate(
            F.slice(weights, 1, knot + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (total - (weights[0] + weight) / 2) / (F.size(weights) - 1)

    return padded_schedules.withColumn(
        "demand", transform(weights, integrate_to_knot)
    ).withColumn("weight", array_max("demand"))


def _allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget in proportion to weight, subject to each source's cap (water-filling).

    Sources saturate in ascending order of cap / weight. Assuming any prefix of that order is saturated gives a lower
    bound on the fill level (size per unit of weight). The correct prefix gives the exact level, so take the maximum.
    """
    sources = materialize(sources.fillna(0.0, ["weight"]))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    active_sources = sources.where(weight > 0).select(
        "source", "source_size", "weight", lit(0).alias("all")
    )
    sorted_sources = SortedGroups(active_sources, ["all"], [cap / weight, "source"])
    running_totals = sorted_sources.scan(
        full=sum_before(cap), later=sum_after(weight)
    ).rows
    fill_level = (
        running_totals.agg(
            F.max((budget - col("full")) / (weight + col("later")))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(cap, weight * fill_level))


def _position(fraction: Column) -> Column:
    """Return the position where a source's demand reaches ``fraction`` of its total. Demand is piecewise quadratic."""
    weights = col("weights")
    demand = col("demand")
    target_demand = fraction * col("weight")
    num_segments = F.size(weights) - 1
    knot = least(
        F.size(
            F.filter(
                F.slice(demand, 2, num_segments),
                lambda knot_demand: knot_demand < target_demand,
            )
        ),
        num_segments - 1,
    )
    start_weight = get(weights, knot)
    slope = get(weights, knot + 1) - get(weights, knot)
    area = (target_demand - get(demand, knot)) * num_segments
    end_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * area, lit(0.0))
    )
    return (
        knot + coalesce(try_divide(2 * area, start_weight + end_weight), lit(0.0))
    ) / num_segments
