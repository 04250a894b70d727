"""Apply vectorized functions to a DataFrame in size-bounded Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

CHUNK_BYTES = 2**21
_ROW_OVERHEAD_BYTES = 32


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to every chunk of ``df``. It must return the columns of ``schema``, keyed by name.

    Vectorized code uses many times the memory of its input text, so a chunk ends at the row that reaches
    ``chunk_bytes``. Rows are never split. Spark broadcasts ``func`` along with any model it captures.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def chunked_column(
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *input_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Like ``map_chunks``, but return a struct column for a one-to-one ``func``. Only ``input_cols`` leave the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(struct_array: pa.Array) -> pa.Array:
        chunks = split_batch(
            pa.RecordBatch.from_struct_array(struct_array), chunk_bytes
        )
        results = [
            pa.RecordBatch.from_pydict(func(chunk), arrow_schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic, or the optimizer would inline it into every filter and field that uses it.
    return arrow_udf(process_batch, spark_schema).asNondeterministic()(
        struct(*input_cols)
    )


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    chunk_ids = lengths_to_offsets(row_sizes)[:-1] // chunk_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
