"""Exact, size-aware Jaccard self-join on word shingles.

Similar sets share at least two prefix shingles. Following Deng, Tao and Li ("Overlap Set Similarity Joins with
Theoretical Guarantees", 2018), a *small* set enumerates every two-shingle subset of its prefix and uses the subsets
as join keys, which is cheap for a short prefix and robust to frequent shingles. A *large* set scans the posting
lists of its prefix and counts its overlap with each set in them. The size boundary between small and large sets is
chosen to minimise the estimated cost. Every candidate pair is then verified against the full texts.

Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle width yields a single
shingle. A null or blank text has no shingles and matches nothing. The similarity threshold is inclusive.
Rows with the same ``doc_id`` are treated as one document, using the longest text. Rows with a null ``doc_id`` are
ignored, and an empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fleetmill.llm.shingles import PARITY_WORDS, SUBSET_SIZE, ShingleScheme
from fleetmill.llm.support.columns import semi_join, sanitize_text, anti_join
from fleetmill.llm.support.components import connected_components
from fleetmill.operators.joins import salted_join
from fleetmill.workspace import create_empty_df, scratch_tables, materialize_to_parquet

# Posting lists longer than this are split into tiles, so that separate tasks can scan them.
LIST_TILE = 256

_MIN_PREFIX_SHARE = 1 / 8
# Sentinel position for postings keyed by a subset rather than a single shingle.
_SUBSET_MARKER = -1


@dataclass(frozen=True)
class JaccardLinks:
    """``members`` holds each ``doc_id``, its ``n_shingles`` and ``class_id``, the smallest id with an identical set.

    ``pairs`` has one row per pair of similar classes: ``class_id`` < ``other_id``, ``n_shared`` and ``n_union``.
    """

    members: DataFrame
    pairs: DataFrame


def find_jaccard_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> JaccardLinks:
    """Find all similar pairs of distinct sets. ``boundary`` overrides the estimated maximum size of a small set."""
    with scratch_tables(docs.sparkSession) as materialize:
        index = _SimilarityIndex(docs, width, threshold, boundary, materialize)
        links = index.verified(
            index.pairs_across(
                create_empty_df(docs.sparkSession, "node long, root long")
            )
        )
        members = index.members.select("doc_id", "n_shingles", "class_id")
        return JaccardLinks(
            materialize_to_parquet(members),
            materialize_to_parquet(links.withColumnRenamed("doc_id", "class_id")),
        )


def find_jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` (smallest connected id) and ``n_rows``.

    A cluster of near-duplicates has a quadratic number of edges, but a linear number is enough to connect it. Each
    set is therefore first compared with its posting list leaders, and the full search skips pairs already connected.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        index = _SimilarityIndex(docs, width, threshold, boundary, materialize)
        clusters = connected_components(
            index.verified(index.leader_pairs()).select("doc_id", "other_id"),
            materialize,
        )
        cross_edges = index.verified(index.pairs_across(clusters)).select(
            "doc_id", "other_id"
        )
        roots = (
            clusters
            if cross_edges.isEmpty()
            else connected_components(clusters.union(cross_edges), materialize)
        )
        with_roots = salted_join(
            index.members,
            roots.toDF("class_id", "root"),
            ["class_id"],
            spread_by="doc_id",
        )
        component_id = coalesce("root", "class_id").alias("component_id")
        return materialize_to_parquet(
            with_roots.select("doc_id", "n_shingles", component_id, "n_rows")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component, keeping the smallest ``doc_id`` and all columns."""
    components = find_jaccard_components(docs, width, threshold)
    unique_docs = anti_join(
        docs, components.where("doc_id != component_id or n_rows > 1").select("doc_id")
    )
    duplicate_ids = components.where("doc_id = component_id and n_rows > 1").select(
        "doc_id"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    longest_row = max_by(struct("*"), _text_sort_key())
    return unique_docs.unionByName(
        semi_join(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(longest_row.alias("row"))
        .select("row.*")
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the maximum set size for subset enumeration that minimises the total number of postings scanned.

    Collects one row per distinct size to the driver, which is at most ``sqrt(2 * n)`` rows for ``n`` shingles.
    """
    best_size, min_cost, cumulative_cost = 0, 0.0, 0.0
    for size, extra_cost in sorted(
        sets.groupBy("size").agg(F.sum("subset_surcharge")).collect()
    ):
        cumulative_cost += extra_cost
        if cumulative_cost < min_cost:
            best_size, min_cost = size, cumulative_cost
    return best_size


class _SimilarityIndex:
    """Inverted index over a corpus's distinct shingle sets. Valid only while the tables written by ``keep`` exist."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        boundary: int | None,
        keep: Callable[[DataFrame], DataFrame],
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word or more, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._shingling = ShingleScheme(width, self._threshold)
        self._keep = keep

        self._texts = docs.select(
            col("doc_id").cast("long"), sanitize_text(), _text_sort_key()
        ).where("doc_id is not null")
        signatures = keep(
            self._shingling.describe(self._texts).withColumn(
                "row_id", monotonically_increasing_id()
            )
        )
        self.members = keep(_group_identical_sets(signatures))
        self._sets = anti_join(
            signatures, _find_duplicate_rows(signatures, self.members)
        ).where("size > 0")

        postings = self._all_postings(
            choose_size_boundary(self._sets) if boundary is None else boundary
        )
        list_lengths = (
            postings.groupBy("key")
            .agg(count("*").alias("list_length"))
            .where("list_length > 1")
        )
        self._postings = keep(postings.join(list_lengths, "key"))

    def leader_pairs(self) -> DataFrame:
        """Pair each set with up to two likely matches: its most frequent posting list leader and its lowest-id one.

        A list's leader is the member with the fewest rarer shingles, which is the most typical member of a cluster.
        A leader that covers only a small fraction of a set's prefix is a chance match, left to the full search.
        """
        leaders = self._postings.groupBy("key").agg(
            F.min(struct("position", "doc_id", "size")).alias("leader")
        )
        sizes = col("size"), col("leader.size")
        with_leaders = self._postings.join(leaders, "key").where(
            (col("doc_id") != col("leader.doc_id"))
            & self._suffices(least(*sizes), sizes[0] + sizes[1])
        )
        votes = with_leaders.groupBy(
            "doc_id", "size", col("leader.doc_id").alias("other_id")
        ).count()
        votes = votes.where(
            col("count")
            >= _MIN_PREFIX_SHARE * (sizes[0] - self._least_overlap(sizes[0]))
        )
        top_leaders = votes.groupBy("doc_id").agg(
            array(
                F.max(struct("count", "other_id"))["other_id"], F.min("other_id")
            ).alias("leaders")
        )
        return top_leaders.select(
            "doc_id", explode(array_distinct("leaders")).alias("other_id")
        )

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs not already connected in ``roots``, with the smaller id first."""
        postings = self._entries_of_open_lists(roots)
        num_tiles = F.ceil(col("list_length") / LIST_TILE)
        # Skip pairs within a list's largest cluster and pairs of two distinctive sets. Only the other clusters probe
        # a list, and their distinctive members probe only its core (the largest cluster's non-distinctive members).
        core_flags = when(col("distinctive"), lit([True])).otherwise(lit([True, False]))
        probe_side = postings.where("not in_largest").withColumn(
            "core", explode(core_flags)
        )
        probe_side = probe_side.withColumn(
            "tile", explode(sequence(lit(0), num_tiles - 1))
        )
        is_core = col("in_largest") & ~col("distinctive")
        index_side = postings.withColumns(
            {"core": is_core, "tile": pmod(xxhash64("doc_id"), num_tiles)}
        )

        def expand_for_both_sides(template: str) -> list[Column]:
            return [expr(template.format(side=side)) for side in ("one", "other")]

        ids = expand_for_both_sides("{side}.doc_id")
        sizes = expand_for_both_sides("{side}.size")
        parities = expand_for_both_sides("{side}.parity")
        total_size = sizes[0] + sizes[1]
        hamming_distance = sum(
            bit_count(parities[0][word].bitwiseXOR(parities[1][word]))
            for word in range(PARITY_WORDS)
        )
        matches = probe_side.alias("one").join(
            index_side.alias("other"), ["key", "core", "tile"]
        )
        matches = matches.where("one.family != other.family")
        matches = matches.where(
            "other.in_largest or other.distinctive or one.family < other.family"
        )
        matches = matches.where(
            self._suffices(
                least(*sizes, shiftright(total_size - hamming_distance, 1)), total_size
            )
        )

        # Positional filter: any further overlap lies after the last match and beyond the end of one of the prefixes.
        suffix_length = greatest(
            self._least_overlap(greatest(*sizes)) - SUBSET_SIZE, lit(0)
        )
        max_remaining_overlap = least(
            *expand_for_both_sides("{side}.size - {side}.position - 1"), suffix_length
        )
        match_overlap = when(
            col("one.position") == _SUBSET_MARKER, SUBSET_SIZE
        ).otherwise(1)
        candidates = matches.groupBy(
            least(*ids).alias("doc_id"), greatest(*ids).alias("other_id")
        ).agg(
            self._suffices(
                F.sum(match_overlap) + F.min(max_remaining_overlap), F.max(total_size)
            ).alias("possible")
        )
        return candidates.where("possible").drop("possible")

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose exact similarity meets the threshold, fetching only the texts they need."""
        candidates = self._keep(candidates)
        candidate_texts = semi_join(
            self._texts,
            candidates.select(explode(array("doc_id", "other_id")).alias("doc_id")),
        )
        texts = self._keep(
            candidate_texts.groupBy("doc_id").agg(
                max_by("text", "text_key").alias("text")
            )
        )
        left_df = candidates.join(texts, "doc_id")
        right_df = texts.toDF("other_id", "other_text")
        pairs = salted_join(
            left_df,
            right_df,
            ["other_id"],
            "inner",
            spread_by="doc_id",
            counted_in=candidates,
        )
        is_similar = self._suffices(col("n_shared"), col("n_shared") + col("n_union"))
        return self._keep(self._shingling.compare(pairs).where(is_similar))

    def _all_postings(self, boundary: int) -> DataFrame:
        """Build subset postings for small sets, and shingle postings for large sets and any that may match them."""
        size = col("size").cast("long")
        shingles = self._sets.select(
            "doc_id", size, "prefix", posexplode("prefix").alias("position", "key")
        )
        later_shingles = F.slice("prefix", col("position") + 2, F.size("prefix"))
        subsets = shingles.where(size <= boundary).select(
            "doc_id", "size", "key", explode(later_shingles).alias("second")
        )
        subsets = subsets.select(
            "doc_id", "size", lit(_SUBSET_MARKER), xxhash64("key", "second")
        )
        needs_shingle_postings = (size >= ceil(self._threshold * (boundary + 1))) | (
            self._least_overlap(size) < SUBSET_SIZE
        )
        return shingles.where(needs_shingle_postings).drop("prefix").union(subsets)

    def _entries_of_open_lists(self, roots: DataFrame) -> DataFrame:
        """Return the postings of lists that can yield a new pair, adding ``family``, ``in_largest`` and ``parity``.

        A set is ``distinctive`` if so many of its rarest shingles are in no posting list that it can't be the smaller
        set of a similar pair. This covers most texts that only have boilerplate in common.
        """
        indexed_sets = self._postings.groupBy("doc_id", "size").agg(
            F.min("position").alias("unlisted")
        )
        sets = indexed_sets.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
            "doc_id",
            coalesce("root", "doc_id").alias("family"),
            (~self._suffices(col("size") - col("unlisted"), 2 * col("size"))).alias(
                "distinctive"
            ),
        )
        postings = self._postings.join(sets, "doc_id")
        cluster_stats = postings.groupBy("key", "family").agg(
            count("*").alias("n"), every("distinctive").alias("barren")
        )
        list_stats = cluster_stats.groupBy("key").agg(
            F.max(struct("n", "family"))["family"].alias("largest"),
            ((count("*") > 1) & ~every("barren")).alias("is_open"),
        )
        open_postings = postings.join(
            list_stats.where("is_open").drop("is_open"), "key"
        )
        flagged = open_postings.withColumn(
            "in_largest", col("family") == col("largest")
        ).drop("largest")
        return self._keep(flagged.join(self._sets.select("doc_id", "parity"), "doc_id"))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` shared shingles meet the Jaccard threshold, using integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def _least_overlap(self, size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return call_function(
            "div", size * numerator + (denominator - 1), lit(denominator)
        )


def _text_sort_key() -> Column:
    """Build a sort key that orders texts with the same id by length, breaking ties by checksum."""
    return (
        shiftleft(octet_length(sanitize_text()).cast("long"), 32)
        + crc32(sanitize_text())
    ).alias("text_key")


def _find_duplicate_rows(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``row_id`` of rows that duplicate another document's set, or are extra rows of a repeated id."""
    duplicate_sets = members.where("doc_id != class_id").select("row_id")
    duplicate_ids = members.where("n_rows > 1").select(
        "doc_id", col("row_id").alias("chosen")
    )
    if duplicate_ids.isEmpty():
        return duplicate_sets
    return duplicate_sets.union(
        signatures.join(duplicate_ids, "doc_id")
        .where("row_id != chosen")
        .select("row_id")
    )


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per document, with its representative ``row_id`` and the smallest id with an identical set."""
    documents = signatures.groupBy("doc_id").agg(
        F.max(struct("text_key", "size", "digest", "row_id")).alias("set"),
        count("*").alias("n_rows"),
    )
    documents = documents.select("doc_id", "n_rows", "set.*")
    classes = (
        documents.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    with_classes = salted_join(
        documents, classes, ["digest"], spread_by="doc_id", counted_in=signatures
    )
    class_id = coalesce("class_id", "doc_id").alias("class_id")
    return with_classes.select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        class_id,
        "n_rows",
        "row_id",
    )
