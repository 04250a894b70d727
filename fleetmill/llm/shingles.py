"""Word shingle sets and the compact signatures used to find candidates in a similarity join."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from fleetmill.llm.support.chunks import Columns, map_chunks, lengths_to_offsets
from fleetmill.llm.support.tokens import (
    HASH_MULTIPLIER,
    TokenizedWords,
    sorted_distinct,
)

SUBSET_SIZE = 2
PARITY_WORDS = 8

_HASH_BITS = 56
_MAX_ENCODED_LENGTH = 127
_FREQUENCY_BUCKETS = 2**23
_MAX_FREQUENT_SHINGLES = 2**18


@dataclass(frozen=True)
class ShingleScheme:
    """Shingles of ``width`` words, for finding sets with a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def describe(self, texts_df: DataFrame) -> DataFrame:
        """Compute signatures for each (``doc_id``, ``text_key``, ``text``) row, replacing ``text`` with:

        * ``size`` and ``digest``: the cardinality and hash of the shingle set.
        * ``prefix``: the rarest shingles, enough that the prefixes of similar sets share ``SUBSET_SIZE`` of them.
        * ``subset_surcharge``: the estimated extra posting list entries from indexing subsets, not single shingles.
        * ``parity``: a bitmap. The Hamming distance of two bitmaps is a lower bound on the size of the sets'
          symmetric difference.
        """
        log_frequencies = self._frequency_levels(texts_df)

        def compute_signatures(chunk: pa.RecordBatch) -> Columns:
            shingle_sets = self.sets(chunk["text"])
            prefixes = [
                self._prefix(shingles, log_frequencies) for shingles in shingle_sets
            ]
            return {
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "prefix": prefixes,
                "subset_surcharge": [
                    _estimate_subset_overhead(
                        log_frequencies[_frequency_bucket_indices(prefix)]
                    )
                    for prefix in prefixes
                ],
                "parity": [
                    _compute_parity_signature(shingles) for shingles in shingle_sets
                ],
            }

        signature_schema = "size int, digest binary, prefix array<long>, subset_surcharge double, parity array<long>"
        return map_chunks(
            texts_df,
            compute_signatures,
            f"doc_id long, text_key long, {signature_schema}",
        )

    def compare(self, pairs_df: DataFrame) -> DataFrame:
        """Compute ``n_shared`` and ``n_union`` over the full shingle sets of each ``text`` and ``other_text``."""

        def compute_overlap(chunk: pa.RecordBatch) -> Columns:
            set_pairs = list(
                zip(self.sets(chunk["text"]), self.sets(chunk["other_text"]))
            )
            n_shared = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in set_pairs
                ]
            )
            n_union = (
                np.array([len(left) + len(right) for left, right in set_pairs])
                - n_shared
            )
            return {
                "doc_id": chunk["doc_id"],
                "other_id": chunk["other_id"],
                "n_shared": n_shared,
                "n_union": n_union,
            }

        return map_chunks(
            pairs_df,
            compute_overlap,
            "doc_id long, other_id long, n_shared long, n_union long",
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle codes of each text.

        A code packs the shingle's inverted length above a 56-bit hash. Long shingles sort first because long words
        are rare: unrelated texts almost never share such a shingle, regardless of corpus size.
        """
        words = TokenizedWords(texts)
        # Pad each text so that shingles never span two texts and a text shorter than the width yields one shingle.
        padding = self.width - 1
        offsets = lengths_to_offsets(words.per_text + padding)
        positions = np.arange(len(words.codes)) + padding * words.rows
        word_hashes = np.zeros(offsets[-1] + padding, np.uint64)
        word_lengths = np.zeros(offsets[-1] + padding, np.int64)
        vocabulary = words.distinct.to_numpy(zero_copy_only=False)
        word_hashes[positions] = pd.util.hash_array(vocabulary, categorize=False)[
            words.codes
        ]
        word_lengths[positions] = pc.binary_length(words.distinct).to_numpy()[
            words.codes
        ]

        shingle_hashes, shingle_lengths = np.uint64(0), 0
        for i in range(self.width):
            shingle_hashes = (
                shingle_hashes + word_hashes[i : i + offsets[-1]]
            ) * HASH_MULTIPLIER
            shingle_lengths = shingle_lengths + word_lengths[i : i + offsets[-1]]
        inverted_lengths = np.maximum(_MAX_ENCODED_LENGTH - shingle_lengths, 0)
        codes = inverted_lengths << _HASH_BITS | (
            shingle_hashes >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        counts = np.maximum(words.per_text - padding, words.per_text > 0)
        return [
            sorted_distinct(codes[start : start + count])
            for start, count in zip(offsets, counts)
        ]

    def _prefix(self, shingles: np.ndarray, log_frequencies: np.ndarray) -> np.ndarray:
        prefix_length = (
            len(shingles) - ceil(self.threshold * len(shingles)) + SUBSET_SIZE
        )
        return shingles[
            np.argsort(
                log_frequencies[_frequency_bucket_indices(shingles)], kind="stable"
            )[:prefix_length]
        ]

    def _frequency_levels(self, texts_df: DataFrame) -> np.ndarray:
        """Build a fixed-size table of log2 counts for the most frequent shingles.

        Sorting by it moves boilerplate to the end of every set. Any ordering yields the same matches, so shingles
        that never repeat within a chunk can be dropped before the shuffle.
        """

        def count_repeated_shingles(chunk: pa.RecordBatch) -> Columns:
            shingles, counts = np.unique(
                np.concatenate(self.sets(chunk["text"])), return_counts=True
            )
            return {
                "cell": _frequency_bucket_indices(shingles[counts > 1]),
                "count": counts[counts > 1],
            }

        chunk_counts_df = map_chunks(
            texts_df.select("text"), count_repeated_shingles, "cell long, count long"
        )
        totals_df = chunk_counts_df.groupBy("cell").agg(F.sum("count").alias("count"))
        top_buckets = (
            totals_df.orderBy(desc("count"), "cell")
            .limit(_MAX_FREQUENT_SHINGLES)
            .toArrow()
        )
        log_frequencies = np.zeros(_FREQUENCY_BUCKETS, np.uint8)
        log_frequencies[top_buckets["cell"].to_numpy()] = np.log2(
            top_buckets["count"].to_numpy()
        )
        return log_frequencies


def _frequency_bucket_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles & (_FREQUENCY_BUCKETS - 1)


def _estimate_subset_overhead(log_frequencies: np.ndarray) -> float:
    """Estimate the extra entries, using a subset's rarer shingle as its frequency since a passage's shingles co-occur."""
    subsets_per_shingle = np.arange(len(log_frequencies))[::-1]
    return np.ldexp(subsets_per_shingle - 1.0, log_frequencies).sum()


def _compute_parity_signature(shingles: np.ndarray) -> np.ndarray:
    num_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).view(np.int64)
