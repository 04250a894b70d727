"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to one leaf. A query visits leaves in
best-bin-first order. The number of visits is calibrated by running an exact search for a sample of the queries and
increasing the visits until the target recall is reached. Leaves are packed into blocks of bounded size, and each task
scores one block against one batch of the queries that visit it, so neither large nor frequently visited leaves cause
task skew.

Vectors are ignored if they are null or all zero, contain a null or non-finite value, differ from the most common
dimension or have no id. For duplicate ids, a query uses the greatest vector and a candidate the highest-scoring one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fleetmill.llm.kmeans_tree import KMeansTree
from fleetmill.llm.support.chunks import (
    Columns,
    to_list_array,
    positions_within_segments,
    map_chunks,
    lengths_to_offsets,
)
from fleetmill.llm.support.columns import bounded_sample, deterministic_random
from fleetmill.operators.joins import broadcast_if_small
from fleetmill.workspace import create_empty_df, materialize_to_parquet

# Each block is shuffled once per query batch that visits it, and each batch once per block, so keep both large.
BLOCK_ROWS = 8_192
BATCH_QUERIES = 4_096
# Number of queries scored against a block at a time. The score matrix takes about 16 MB per task.
SCORED_AT_ONCE = 256

_MIN_SAMPLES_PER_LEAF = 8
# Keep routing chunks small, because each query may visit thousands of leaves.
_ROUTING_CHUNK_BYTES = 2**12
_CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and its indexed vectors.

    ``vectors`` has ``vec_id``, ``vector``, ``leaf`` and ``block`` columns. ``leaf_sizes`` is indexed by tree node.
    """

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: np.ndarray
    block_rows: int


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Find the approximate ``k`` nearest ``embeddings`` for each query. Both inputs have ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product in double precision.
    Ties go to the smaller id, and a query never matches its own id. If there are fewer than ``k`` candidates, all of
    them are returned.
    """
    index = build_index(embeddings)
    if index is None:
        return create_empty_df(embeddings.sparkSession, _RESULT_SCHEMA)
    return search_index(
        index, queries, k, calibrate_leaf_visits(index, queries, k, recall)
    )


def build_index(
    embeddings: DataFrame,
    leaf_rows: int = 32,
    branching: int = 16,
    sample_numbers: int = 2**22,
    seed: int = 0,
) -> TreeIndex | None:
    """Build an index of all valid vectors, or return None if there are none.

    The tree is fitted on a sample of about ``sample_numbers`` scalar values (vectors times dimensions). Each leaf
    holds up to roughly ``leaf_rows`` vectors, or more if the sample is too small to fit that many leaves.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    most_common_length = (
        valid_vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common_length is None:
        return None
    dimensions, row_count = most_common_length
    valid_vectors = valid_vectors.where(size("vector") == dimensions)
    sample_df = bounded_sample(
        valid_vectors,
        ceil(sample_numbers / dimensions),
        deterministic_random("vec_id", seed=seed),
    )
    sample = _to_matrix(sample_df.toArrow()["vector"])
    leaf_size = max(
        leaf_rows * len(sample) // row_count, min(leaf_rows, _MIN_SAMPLES_PER_LEAF)
    )
    tree = KMeansTree.fit(sample, leaf_size, branching, seed)

    assigned = materialize_to_parquet(
        map_chunks(
            valid_vectors,
            partial(_assign_leaves, tree),
            "vec_id long, vector array<double>, leaf int",
        )
    )
    leaf_counts = assigned.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.centres), np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    # Lay the leaves out contiguously and split them into blocks, so an oversized leaf spans several blocks.
    layout = pa.table(
        {
            "leaf": np.arange(len(sizes), dtype=np.int32),
            "start": lengths_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    position = col("start") + pmod(xxhash64("vec_id"), col("size"))
    with_layout = assigned.join(
        broadcast(embeddings.sparkSession.createDataFrame(layout)), "leaf"
    )
    return TreeIndex(
        tree,
        with_layout.select(
            *assigned.columns, floor(position / BLOCK_ROWS).alias("block")
        ),
        sizes,
        BLOCK_ROWS,
    )


def calibrate_leaf_visits(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
    seed: int = 0,
) -> int:
    """Return the fewest leaf visits that reach ``recall`` on a query sample, with a margin of two standard errors."""
    sample = materialize_to_parquet(
        bounded_sample(
            _prepare_queries(index, queries),
            sample_size,
            deterministic_random("query_id", seed=seed),
        )
    )
    exact_neighbours = _find_ranked_candidates(
        index, sample, k, visits=len(index.leaf_sizes)
    )
    ground_truth = (
        exact_neighbours.groupBy("query_id")
        .agg(collect_list("leaf").alias("leaves"))
        .join(sample, "query_id")
        .collect()
    )

    visit_ranks = []
    for row in ground_truth:
        rank_by_leaf = {
            leaf: rank
            for rank, leaf in enumerate(
                index.tree.best_bin_first(np.array(row.vector)), start=1
            )
        }
        visit_ranks.append([rank_by_leaf[leaf] for leaf in row.leaves])
    neighbour_counts = np.array([len(ranks) for ranks in visit_ranks], np.int64)
    required_visits = np.concatenate([[], *visit_ranks])
    query_indices = np.repeat(np.arange(len(visit_ranks)), neighbour_counts)
    for visits in np.unique(required_visits):
        recalls = (
            np.bincount(query_indices, required_visits <= visits) / neighbour_counts
        )
        if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall:
            return int(visits)
    return len(index.leaf_sizes)


def search_index(
    index: TreeIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    """Search the index like ``find_nearest_neighbours``, with a given number of leaf visits.

    A query visits additional leaves if needed, until it has seen more than ``k`` vectors.
    """
    return _find_ranked_candidates(
        index, _prepare_queries(index, queries), k, visits
    ).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors.where(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _prepare_queries(index: TreeIndex, queries: DataFrame) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries).where(
        size("vector") == index.tree.centres.shape[1]
    )
    return valid_queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.max("vector").alias("vector")
    )


def _find_ranked_candidates(
    index: TreeIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    route_fn = partial(
        _route_queries, index.tree, index.leaf_sizes, index.block_rows, k, visits
    )
    schema = "query_id long, vector array<double>, block long, leaves array<int>"
    # Queries are small but expensive to process, so set the partition count instead of letting Spark go by data size.
    repartitioned = queries.repartition(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    routed = materialize_to_parquet(
        map_chunks(repartitioned, route_fn, schema, _ROUTING_CHUNK_BYTES)
    )
    batch_counts = routed.groupBy("block").agg(
        F.ceil(count("*") / BATCH_QUERIES).alias("batches")
    )
    batch_counts = broadcast_if_small(batch_counts, max_rows=1_000_000)
    batched_queries = routed.join(batch_counts, "block").withColumn(
        "batch", pmod(xxhash64("query_id"), col("batches"))
    )
    batch_ids = explode(sequence(lit(0), col("batches") - 1))
    replicated_vectors = index.vectors.join(batch_counts, "block").withColumn(
        "batch", batch_ids
    )

    cogrouped = batched_queries.groupBy("block", "batch").cogroup(
        replicated_vectors.drop("batches").groupBy("block", "batch")
    )
    candidates = cogrouped.applyInArrow(
        lambda batch, block: _search_block(k, batch, block),
        "query_id long, vec_id long, leaf int, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k = candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    deduplicated = top_k.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), max_by("leaf", "score").alias("leaf")
    )
    return deduplicated.withColumn("rank", row_number().over(rank_window))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _assign_leaves(tree: KMeansTree, chunk: pa.RecordBatch) -> Columns:
    return {
        "vec_id": chunk["vec_id"],
        "vector": chunk["vector"],
        "leaf": tree.leaves_of(_to_matrix(chunk["vector"])),
    }


def _route_queries(
    tree: KMeansTree,
    sizes: np.ndarray,
    block_rows: int,
    k: int,
    visits: int,
    chunk: pa.RecordBatch,
) -> Columns:
    """Return one row per (query, block) pair, listing the leaves the query visits in that block."""
    leaf_sizes = sizes.tolist()
    offsets = lengths_to_offsets(sizes)

    def select_leaves(query: np.ndarray) -> np.ndarray:
        leaves, candidate_count = [], 0
        for leaf in tree.best_bin_first(query):
            if len(leaves) >= visits and candidate_count > k:
                break
            leaves.append(leaf)
            candidate_count += leaf_sizes[leaf]
        return np.sort([leaf for leaf in leaves if leaf_sizes[leaf]])

    leaves_per_query = [select_leaves(query) for query in _to_matrix(chunk["vector"])]
    leaves = np.concatenate(leaves_per_query)
    query_indices = np.repeat(
        np.arange(chunk.num_rows),
        [len(query_leaves) for query_leaves in leaves_per_query],
    )
    first_blocks = offsets[leaves] // block_rows
    block_counts = (offsets[leaves + 1] - 1) // block_rows - first_blocks + 1
    query_indices = np.repeat(query_indices, block_counts)
    blocks = np.repeat(first_blocks, block_counts) + positions_within_segments(
        block_counts
    )
    is_group_start = (np.diff(query_indices, prepend=-1) != 0) | (
        np.diff(blocks, prepend=-1) != 0
    )
    return {
        "query_id": chunk["query_id"].take(query_indices[is_group_start]),
        "vector": chunk["vector"].take(query_indices[is_group_start]),
        "block": blocks[is_group_start],
        "leaves": to_list_array(
            np.repeat(leaves, block_counts).astype(np.int32),
            np.cumsum(is_group_start) - 1,
            is_group_start.sum(),
        ),
    }


def _search_block(k: int, batch: pa.Table, block: pa.Table) -> pa.Table:
    """Return each query's top ``k`` candidates from the leaves it visits in one block."""
    if not batch.num_rows or not block.num_rows:
        return _CANDIDATE_SCHEMA.empty_table()
    block = block.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    vectors = _to_matrix(block["vector"])
    ids = block["vec_id"].to_numpy()
    is_distinct = np.append(
        True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
    )
    candidates = (
        vectors[is_distinct],
        ids[is_distinct],
        block["leaf"].to_numpy()[is_distinct],
    )
    return pa.concat_tables(
        _top_k_in_leaves(*candidates, k, sub_batch)
        for sub_batch in batch.to_batches(SCORED_AT_ONCE)
    )


def _top_k_in_leaves(
    vectors: np.ndarray,
    ids: np.ndarray,
    leaf_ids: np.ndarray,
    k: int,
    batch: pa.RecordBatch,
) -> pa.Table:
    """Return the top ``k`` vectors per query. ``leaf_ids`` holds each vector's leaf and must be sorted."""
    queries = _to_matrix(batch["vector"])
    query_ids = batch["query_id"].to_numpy()
    scores = np.full((len(queries), len(vectors)), -np.inf)
    visited_leaves = np.asarray(pc.list_flatten(batch["leaves"]))
    query_indices = np.asarray(pc.list_parent_indices(batch["leaves"]))[
        np.argsort(visited_leaves, kind="stable")
    ]
    leaves, counts = np.unique(visited_leaves, return_counts=True)
    leaf_bounds = np.searchsorted(leaf_ids, leaves), np.searchsorted(
        leaf_ids, leaves, side="right"
    )
    for rows, start, end in zip(
        np.split(query_indices, np.cumsum(counts)), *leaf_bounds
    ):
        scores[rows, start:end] = queries[rows] @ vectors[start:end].T
    scores[query_ids[:, None] == ids] = -np.inf

    # Rounding error in a matrix product varies by position. Rescore every candidate that could reach or tie with
    # the k-th best score using a fixed summation order, so that identical vectors get identical scores.
    kth_index = max(len(vectors) - k, 0)
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    rows, columns = np.nonzero(
        scores
        > (np.partition(scores, kth_index, axis=1)[:, kth_index] - tolerance)[:, None]
    )
    exact_scores = sum(
        queries[:, dim][rows] * vectors[:, dim][columns]
        for dim in range(queries.shape[1])
    )
    top_k = np.lexsort((ids[columns], -exact_scores, rows))[
        positions_within_segments(np.bincount(rows)) < k
    ]
    return pa.table(
        [
            query_ids[rows[top_k]],
            ids[columns[top_k]],
            leaf_ids[columns[top_k]],
            exact_scores[top_k],
        ],
        schema=_CANDIDATE_SCHEMA,
    )
