"""Score documents by their marginal probability under a unigram subword model.

A text is modelled as a sequence of space-prefixed words followed by an end-of-text token. Subword pieces never cross
a word boundary, so the sum over all segmentations of a text is the product of the per-word sums, which ``lattice``
computes with the forward algorithm. The set of pieces is fixed by an existing vocabulary. Their scores are initialized
from that vocabulary and can be fitted to a corpus. A word-level unigram model with add-one smoothing is reported as a
baseline.

Words are split on ASCII whitespace, and only A to Z are lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from fleetmill.llm.lattice import Lattice, Vocabulary
from fleetmill.llm.support.chunks import Columns, to_list_array, map_chunks, split_batch
from fleetmill.llm.support.columns import sanitize_text
from fleetmill.llm.support.tokens import TokenizedWords
from fleetmill.workspace import materialize_to_parquet

# Limit the number and byte length of the words sent to every task. All other words are looked up with a join.
MAX_FREQUENT_WORDS = 2**19
_MAX_FREQUENT_WORD_LENGTH = 64

_TEXT_CHUNK_BYTES = 2**23
_LATTICE_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class LatticeModel:
    """A scored vocabulary, the ``count`` of each ``word`` in the training data, and the number of training texts."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    texts: int


def train_lattice_model(
    docs: DataFrame, vocabulary: Vocabulary, passes: int = 2
) -> LatticeModel:
    """Count the words in ``text`` and fit the piece scores with ``passes`` iterations of expectation maximization.

    With zero passes or empty input, the vocabulary's original scores are kept. Null text is treated as empty.
    """
    partial_counts = map_chunks(
        docs.select(sanitize_text()),
        _count_words,
        "word string, count long",
        _TEXT_CHUNK_BYTES,
    )
    word_counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    doc_count = docs.count()
    fitted_vocabulary = vocabulary
    for _ in range(passes):
        e_step = partial(_compute_expected_counts, fitted_vocabulary)
        expected_counts = map_chunks(
            word_counts, e_step, "node long, uses double", _LATTICE_CHUNK_BYTES
        )
        totals = (
            expected_counts.groupBy("node").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = np.zeros(len(vocabulary.scores))
        piece_counts[0], piece_counts[totals["node"].to_numpy()] = (
            doc_count,
            totals["uses"].to_numpy(),
        )
        fitted_vocabulary = vocabulary.fitted(piece_counts)
    return LatticeModel(fitted_vocabulary, word_counts, doc_count)


def score_documents(
    docs: DataFrame, model: LatticeModel, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 marginal probability of its full text.

    A document's tokens are its words plus one end-of-text token. ``n_tokens`` is their count, ``n_known`` is how many
    were seen in training, and ``train_tokens`` is the total number of training tokens. ``base_score`` is the log10
    probability under the word-level baseline. Null or empty text has only the end-of-text token. Duplicate rows and
    null ids are preserved. ``max_frequent_words`` affects the query plan but not the result.
    """
    # Safe to collect: N words have at most sqrt(2 * N) distinct counts.
    count_histogram = sorted(
        model.word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    train_tokens = model.texts + sum(
        count * n_words for count, n_words in count_histogram
    )
    distinct_tokens = (model.texts > 0) + sum(n_words for _, n_words in count_histogram)

    score_fn = partial(
        _score_chunk,
        model.vocabulary,
        _score_frequent_words(model, count_histogram, max_frequent_words),
    )
    schema = "doc_id long, n_words long, n_frequent long, log_counts double, log_likelihood double, rare array<string>"
    scored = map_chunks(
        docs.select(col("doc_id").cast("long"), sanitize_text()),
        score_fn,
        schema,
        _TEXT_CHUNK_BYTES,
    )
    scored = materialize_to_parquet(
        scored.withColumn("row_id", monotonically_increasing_id())
    )

    rare_words = scored.select("row_id", explode("rare").alias("word")).join(
        model.word_counts, "word"
    )
    rare_stats = rare_words.groupBy("row_id").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(col("count") + 1)).alias("rare_log_counts"),
    )
    doc_stats = (
        scored.drop("rare")
        .join(rare_stats, "row_id", "left")
        .fillna(0, ["n_rare", "rare_log_counts"])
    )
    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + col("rare_log_counts") + log10(model.texts + 1)
    return doc_stats.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_frequent") + col("n_rare") + int(model.texts > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log10(train_tokens + distinct_tokens + 1)).alias(
            "base_score"
        ),
        ((col("log_likelihood") + model.vocabulary.end_score) / log(10)).alias("score"),
    )


def _score_frequent_words(
    model: LatticeModel, count_histogram: list[tuple[int, int]], max_words: int
) -> pa.Table:
    """Precompute scores for up to ``max_words`` of the most frequent words, which would be hot keys in a join."""
    count_cutoff = 0
    for count, n_words in count_histogram:
        max_words -= n_words
        if max_words < 0:
            count_cutoff = count
            break
    frequent = model.word_counts.where(
        (col("count") > count_cutoff)
        & (octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    )
    schema = "word string, count long, log_likelihood double"
    scored = map_chunks(
        frequent,
        partial(_with_log_likelihoods, model.vocabulary),
        schema,
        _LATTICE_CHUNK_BYTES,
    )
    return scored.toArrow().combine_chunks()


def _count_words(chunk: pa.RecordBatch) -> Columns:
    words = TokenizedWords(chunk["text"])
    return {"word": words.distinct, "count": np.bincount(words.codes)}


def _compute_expected_counts(vocabulary: Vocabulary, chunk: pa.RecordBatch) -> Columns:
    expected_counts = Lattice(chunk["word"], vocabulary).expected_uses(
        chunk["count"].to_numpy()
    )
    return {
        "node": np.flatnonzero(expected_counts),
        "uses": expected_counts[expected_counts > 0],
    }


def _with_log_likelihoods(vocabulary: Vocabulary, chunk: pa.RecordBatch) -> Columns:
    return {
        "word": chunk["word"],
        "count": chunk["count"],
        "log_likelihood": _compute_log_likelihoods(vocabulary, chunk["word"]),
    }


def _compute_log_likelihoods(vocabulary: Vocabulary, words: pa.Array) -> np.ndarray:
    batches = split_batch(pa.record_batch({"word": words}), _LATTICE_CHUNK_BYTES)
    return np.concatenate(
        [
            [],
            *(
                Lattice(batch["word"], vocabulary).log_likelihoods()
                for batch in batches
            ),
        ]
    )


def _score_chunk(
    vocabulary: Vocabulary, frequent: pa.Table, chunk: pa.RecordBatch
) -> Columns:
    """Compute per-document statistics, listing the ``rare`` words so their training counts can be joined later."""
    words = TokenizedWords(chunk["text"])
    frequent_indices = pc.index_in(words.distinct, frequent["word"])
    is_rare = frequent_indices.is_null().to_numpy(zero_copy_only=False)
    frequent_matches = frequent.take(frequent_indices.drop_null())
    log_likelihoods = np.zeros(len(is_rare))
    log_counts = np.zeros(len(is_rare))
    log_likelihoods[is_rare] = _compute_log_likelihoods(
        vocabulary, words.distinct.filter(is_rare)
    )
    log_likelihoods[~is_rare] = frequent_matches["log_likelihood"].to_numpy()
    log_counts[~is_rare] = np.log10(frequent_matches["count"].to_numpy() + 1)

    rare_positions = np.flatnonzero(is_rare[words.codes])
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.per_text,
        "n_frequent": words.per_text
        - np.bincount(words.rows[rare_positions], minlength=chunk.num_rows),
        "log_counts": np.bincount(words.rows, log_counts[words.codes], chunk.num_rows),
        "log_likelihood": np.bincount(
            words.rows, log_likelihoods[words.codes], chunk.num_rows
        ),
        "rare": to_list_array(
            words.distinct.take(words.codes[rare_positions]),
            words.rows[rare_positions],
            chunk.num_rows,
        ),
    }
