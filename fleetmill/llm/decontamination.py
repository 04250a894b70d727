"""Detect benchmark contamination in training documents by winnowing, using only native Spark expressions.

A *window* is a fixed number of consecutive words from a benchmark item, or the entire item if it is shorter. For both
documents and benchmark items, k-grams are hashed and each window's minimum hash is kept as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Adjacent windows usually share a fingerprint, so few are stored, and identical windows
always do, so there are no false negatives. When a document fingerprint matches a benchmark fingerprint, the match is
expanded to the windows that selected it, which are then verified by exact comparison.

Words are runs of ASCII alphanumeric or non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetmill.llm.support.columns import lower_ascii, sanitize_text, anti_join
from fleetmill.operators.joins import join_dimension
from fleetmill.workspace import materialize, materialize_to_parquet

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Fingerprints are prefiltered on their low bits, which bounds the broadcast size regardless of benchmark size.
PREFILTER_BITS = 23


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    ``n_words`` is the document's word count, and ``n_hit`` is the number of words covered by a matching window.
    ``spans`` lists the matched ranges as zero-based word positions (end exclusive), and ``item_ids`` lists the matched
    items. A document is ``contaminated`` if at least one word and at least ``percent`` percent of its words match.
    ``text_key`` is a hash of its text.

    Null and empty texts have no words in either input. Duplicate documents each get a row, regardless of ID, while
    duplicate items count once. Items with a null ID still match but are omitted from ``item_ids``. An empty benchmark
    produces no matches.
    """
    items = benchmark.select("item_id", _words().alias("words")).where(
        size("words") > 0
    )
    items = items.withColumn("length", least(size("words"), lit(window)))
    tiers = _group_lengths_by_guarantee(
        [length for (length,) in items.select("length").distinct().collect()], window
    )
    benchmark_windows = materialize(
        reduce(
            DataFrame.union,
            (_build_benchmark_windows(items, *tier) for tier in tiers.items()),
        )
    )

    tokenized_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_key"), _words().alias("words")
    )
    tokenized_docs = tokenized_docs.withColumns(
        {"row_id": monotonically_increasing_id(), "n_words": size("words").cast("long")}
    )
    candidates = materialize_to_parquet(
        _find_candidate_windows(tokenized_docs, benchmark_windows, tiers)
    )
    matches = join_dimension(
        candidates.where("passage is not null"),
        benchmark_windows,
        ["fingerprint", "passage"],
        "inner",
        spread_by="row_id",
    )

    doc_columns = ["row_id", "doc_id", "text_key", "n_words"]
    occurrences = matches.select(
        *doc_columns, "item_id", struct("start", "length").alias("occurrence")
    )
    hits_per_doc = (
        candidates.where("opens_text")
        .select(*doc_columns)
        .unionByName(occurrences, allowMissingColumns=True)
        .groupBy(*doc_columns)
        .agg(
            _covered_positions(collect_set("occurrence")).alias("hit"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit = size("hit").cast("long")
    return hits_per_doc.select(
        *doc_columns[1:],
        n_hit.alias("n_hit"),
        _positions_to_spans(col("hit")).alias("spans"),
        sort_array("item_ids").alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Remove the rows that ``find_contamination`` flags as contaminated, preserving all columns of ``docs``."""
    contaminated_docs = find_contamination(docs, benchmark, window, percent).where(
        "contaminated"
    )
    contaminated_keys = materialize(
        contaminated_docs.select(xxhash64("doc_id").alias("id_key"), "text_key")
    )
    join_keys = xxhash64("doc_id").alias("id_key"), xxhash64("text").alias("text_key")
    return anti_join(
        docs.select(struct("*").alias("row"), *join_keys), contaminated_keys
    ).select("row.*")


def winnow(texts: DataFrame, guarantee: int) -> DataFrame:
    """Add a ``minima`` column with the minimum k-gram hash of each window of ``guarantee`` consecutive ``words``."""
    k = (guarantee + 1) // 2
    word_hashes = texts.withColumn(
        "minima", transform("words", lambda word: xxhash64(word))
    )
    kgram_hashes = word_hashes.withColumn(
        "minima", _sliding_reduce(col("minima"), k, xxhash64)
    )
    return kgram_hashes.withColumn(
        "minima", _sliding_reduce(col("minima"), guarantee - k + 1, least)
    )


def _group_lengths_by_guarantee(
    lengths: Sequence[int], window: int
) -> dict[int, list[int]]:
    """Group window lengths by winnowing guarantee threshold. Lengths below ``window`` round down to a power of two."""
    tiers = {window: [window]}
    for length in sorted(set(lengths) - {window}):
        tiers.setdefault(1 << (length.bit_length() - 1), []).append(length)
    return tiers


def _build_benchmark_windows(
    items: DataFrame, guarantee: int, lengths: Sequence[int]
) -> DataFrame:
    winnowed = winnow(items.where(col("length").isin(lengths)), guarantee)
    window_starts = winnowed.select(
        "item_id",
        "words",
        "length",
        posexplode_outer("minima").alias("start", "fingerprint"),
    )
    passages = window_starts.select(
        "fingerprint", _extract_passage(max(lengths)).alias("passage"), "item_id"
    )
    return passages.where("passage is not null").distinct()


def _find_candidate_windows(
    texts: DataFrame, benchmark_windows: DataFrame, tiers: dict[int, list[int]]
) -> DataFrame:
    """Return passages whose fingerprints pass the prefilter, plus at least one row flagged ``opens_text`` per text.

    This runs in the task that reads the text, without a shuffle. Outer generators are used because Spark would infer
    a filter from a non-outer one and recompute all the hashes to evaluate it.
    """
    doc_columns = texts.columns
    for guarantee in tiers:
        texts = _with_fingerprints(winnow(texts, guarantee), guarantee)
    fingerprints = texts.select(
        *doc_columns,
        concat(*(f"fingerprints_{guarantee}" for guarantee in tiers)).alias("all"),
    )
    fingerprints = fingerprints.select(
        *doc_columns, posexplode_outer("all").alias("number", "chosen")
    )
    fingerprints = fingerprints.select(
        *doc_columns, "chosen.*", (coalesce("number", lit(0)) == 0).alias("opens_text")
    )

    low_bits = col("fingerprint").bitwiseAND(2**PREFILTER_BITS - 1)
    prefilter = broadcast(benchmark_windows.select(low_bits.alias("listed")).distinct())
    hits = fingerprints.join(prefilter, low_bits == col("listed"), "left").where(
        "opens_text or listed is not null"
    )

    window_lengths = coalesce(
        *(
            when(col("guarantee") == tier, lit(lengths))
            for tier, lengths in tiers.items()
        )
    )
    window_starts = when(col("listed").isNotNull(), sequence("first", "last"))
    candidates = hits.withColumn("start", explode_outer(window_starts)).withColumn(
        "length", explode_outer(window_lengths)
    )
    passage = _extract_passage(max(tiers)).alias("passage")
    return candidates.select(
        *doc_columns, "opens_text", "fingerprint", "start", "length", passage
    ).drop("words")


def _with_fingerprints(winnowed: DataFrame, guarantee: int) -> DataFrame:
    """Collapse each run of equal ``minima`` into one fingerprint with its ``first`` and ``last`` window index."""
    minima = col("minima")
    run_starts = col("firsts")
    change_indices = transform(
        minima, lambda min_hash, i: when(~min_hash.eqNullSafe(get(minima, i - 1)), i)
    )

    def build_fingerprint(first: Column, run_index: Column) -> Column:
        last = coalesce(get(run_starts, run_index + 1), size(minima)) - 1
        fields = {
            "fingerprint": get(minima, first),
            "first": first,
            "last": last,
            "guarantee": lit(guarantee),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    with_run_starts = winnowed.withColumn("firsts", array_compact(change_indices))
    return with_run_starts.withColumn(
        f"fingerprints_{guarantee}", transform(run_starts, build_fingerprint)
    ).drop("minima", "firsts")


def _words() -> Column:
    return array_remove(split(lower_ascii(sanitize_text()), _SEPARATOR_PATTERN), "")


def _sliding_reduce(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` consecutive values."""
    if width == 1:
        return values
    first_values = F.slice(values, 1, greatest(size(values) - (width - 1), lit(0)))
    return transform(
        first_values,
        lambda first, i: combine(
            first, *(get(values, i + offset) for offset in range(1, width))
        ),
    )


def _extract_passage(max_length: int) -> Column:
    """Concatenate ``length`` words from ``start``, or return null if the text is too short.

    Avoids ``slice``, which would copy the entire word array for every passage.
    """
    start, length = col("start"), col("length")
    words = (
        when(length > offset, get("words", start + offset))
        for offset in range(max_length)
    )
    return when(start + length <= size("words"), concat_ws(" ", *words))


def _covered_positions(occurrences: Column) -> Column:
    positions = transform(
        occurrences, lambda match: sequence(match.start, match.start + match.length - 1)
    )
    return sort_array(array_distinct(flatten(positions)))


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
