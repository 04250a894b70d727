"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Tokens are lowercased alphanumeric runs. The features are unigrams, prefix stems, bigrams and skip-grams with a gap
of one or two words. They are presence-based and not normalized by text length, so surrounding text doesn't dilute
an insult. L1 regularization keeps the model small enough to send to every task, so scoring needs no shuffle.

Benign words far outnumber insults in a text, so with few labels a plain model would overfit to them. Each feature
is therefore scaled by its absolute log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012). Training also
applies feature dropout, so an insult gains weight even when co-occurring insults already determine the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from fleetmill.llm.ftrl import FtrlLearner, FtrlSettings, sigmoid, compute_slot_indices
from fleetmill.llm.support.chunks import Columns, chunked_column, split_batch
from fleetmill.llm.support.columns import (
    bounded_sample,
    deterministic_random,
    sanitize_text,
)
from fleetmill.llm.support.tokens import (
    HASH_MULTIPLIER,
    CodePointBuffer,
    RollingHasher,
    all_unicode_characters,
    sorted_distinct,
)
from fleetmill.workspace import scratch_tables

# A feature's lowest two bits encode the distance between its words; 0 is a unigram. Word pairs are far more
# numerous and sparser than unigrams, so they are down-weighted.
_FEATURE_VALUE_BY_DISTANCE = np.array([1.0, 0.25, 0.25, 0.25], np.float32)
_DISTANCE_MASK = len(_FEATURE_VALUE_BY_DISTANCE) - 1
# Prefix stemming lets the inflected forms of a word share a weight.
_STEM_LENGTH = 5
_BIAS_FEATURE = np.int64(1 << 62)

# Target number of examples per task. Smaller samples train for multiple epochs, up to _MAX_EPOCHS.
_SHARD_EXAMPLES = 10_000
_MAX_EPOCHS = 30
_PREFILTER_BITS = 22

# The pass before the first epoch only collects per-label feature counts.
_COUNTING_PASS = 0
_FEATURE_KEEP_RATE = 0.6
# Additive smoothing: every feature starts with this many examples, split according to the class prior.
_PRIOR_PSEUDOCOUNT = 5
# The absolute log-odds shift at which a feature's scale is 1.
_STRONG_LOG_ODDS = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes and their weights."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_size: int = 60_000,
    settings: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full text of up to ``sample_size`` documents labeled in ``labels_df`` (``doc_id``, ``toxic``).

    The sample is hash-partitioned into shards. One task trains on each in random order, and the weights are averaged.
    Null IDs and labels other than 0 and 1 are ignored, and a document with conflicting labels counts as toxic.
    With no labels every text scores 0.5; with only one class, every score is biased toward that class.
    """
    valid_labels_df = labels_df.select("doc_id", col("toxic").cast("int")).where(
        "doc_id is not null and toxic in (0, 1)"
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sampled_labels_df = broadcast(
        bounded_sample(
            valid_labels_df, sample_size, deterministic_random("doc_id", seed=seed)
        )
    )
    with scratch_tables(docs_df.sparkSession) as checkpoint:
        sample_df = checkpoint(
            docs_df.select("doc_id", sanitize_text()).join(sampled_labels_df, "doc_id")
        )
        num_examples = max(sample_df.count(), 1)
        num_shards = ceil(num_examples / _SHARD_EXAMPLES)
        num_epochs = min(max(_SHARD_EXAMPLES // num_examples, 1), _MAX_EPOCHS)
        train_df = (
            sample_df.repartitionById(
                num_shards, pmod(xxhash64("doc_id"), lit(num_shards)).cast("int")
            )
            .withColumn(
                "epoch", explode(sequence(lit(_COUNTING_PASS), lit(num_epochs)))
            )
            .sortWithinPartitions(
                "epoch", deterministic_random("doc_id", "epoch", seed=seed)
            )
            .select("text", "toxic", "epoch")
        )
        shard_weights_df = train_df.mapInArrow(
            partial(_train_shard, settings, seed), "feature long, weight float"
        )
        mean_weights = (
            shard_weights_df.groupBy("feature")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
            .sort_by("feature")
        )
    return ToxicityModel(
        mean_weights["feature"].to_numpy(), mean_weights["weight"].to_numpy()
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, the ``score`` of its full text (0 to 1), and ``predicted`` (1 or 0).

    Scores at or above the threshold are toxic. Null or empty text is scored on the bias term alone. Rows are scored
    independently, so duplicates and null IDs are preserved.
    """
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[compute_slot_indices(model.features, _PREFILTER_BITS)] = True
    score_struct = chunked_column(
        partial(_score_chunk, model, prefilter, _build_word_char_mask()),
        "score double",
        sanitize_text(),
    )
    scored_df = docs_df.select("doc_id", score_struct["score"].alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_word_char_mask() -> np.ndarray:
    return np.char.isalnum(all_unicode_characters())


def _features(texts: pa.Array, in_words: np.ndarray) -> list[np.ndarray]:
    """Return each text's hashed features, with duplicates. Pairs that cross a text boundary become the bias feature."""
    buffer = CodePointBuffer(pc.utf8_lower(texts).to_pylist())
    starts, ends, row_indices = buffer.runs(in_words.take(buffer.points))
    hasher = RollingHasher(buffer.points)
    words = hasher(starts, ends)
    stems = hasher(starts, np.minimum(ends, starts + _STEM_LENGTH))
    templates = [
        (stems, 0),
        *((words, distance) for distance in range(len(_FEATURE_VALUE_BY_DISTANCE))),
    ]
    features = np.full((len(words), len(templates)), _BIAS_FEATURE)
    for column, (tokens, distance) in enumerate(templates):
        left = slice(max(len(tokens) - distance, 0))
        hashes = (
            (tokens[left] * HASH_MULTIPLIER + tokens[distance:] + np.uint64(distance))
            * HASH_MULTIPLIER
        ).view(np.int64)
        features[left, column] = np.where(
            row_indices[left] == row_indices[distance:],
            hashes & ~_DISTANCE_MASK | distance,
            _BIAS_FEATURE,
        )
    return [
        np.append(text_features, _BIAS_FEATURE)
        for text_features in np.split(
            features, np.searchsorted(row_indices, np.arange(1, len(texts)))
        )
    ]


class _LabelCounts:
    """Per-label document frequency of each feature, hashed into ``2**num_bits`` slots that may collide."""

    def __init__(self, num_bits: int) -> None:
        self._bits = num_bits
        self._counts = np.zeros((2, 2**num_bits), np.float32)
        self._examples = np.ones(2, np.float32)

    def add(self, features: np.ndarray, label: int) -> None:
        self._counts[label, compute_slot_indices(features, self._bits)] += 1
        self._examples[label] += 1

    def scales(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's scale, proportional to its absolute log-count ratio. The bias is not scaled."""
        prior = _PRIOR_PSEUDOCOUNT * self._examples / self._examples.sum()
        clean, toxic = (
            1
            + self._counts.take(compute_slot_indices(features, self._bits), axis=1)
            / prior[:, None]
        )
        return np.where(
            features == _BIAS_FEATURE,
            1,
            np.abs(np.log(toxic / clean)) / _STRONG_LOG_ODDS,
        )


def _train_shard(
    settings: FtrlSettings, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield its weights, premultiplied by the scales so scoring doesn't need the counts."""
    learner = FtrlLearner(settings)
    label_counts = _LabelCounts(settings.table_bits)
    rng = np.random.default_rng(seed)
    in_words = _build_word_char_mask()
    for chunk in chain.from_iterable(map(split_batch, batches)):
        examples = map(sorted_distinct, _features(chunk["text"], in_words))
        for features, label, epoch in zip(
            examples, chunk["toxic"].to_pylist(), chunk["epoch"].to_pylist()
        ):
            if epoch == _COUNTING_PASS:
                label_counts.add(features, label)
            else:
                active_features = features[
                    (rng.random(len(features)) < _FEATURE_KEEP_RATE)
                    | (features == _BIAS_FEATURE)
                ]
                learner.learn(
                    active_features,
                    _FEATURE_VALUE_BY_DISTANCE[active_features & _DISTANCE_MASK]
                    * label_counts.scales(active_features),
                    label,
                )
    features, weights = learner.nonzero_weights()
    yield pa.record_batch(
        [features, weights * label_counts.scales(features)], names=["feature", "weight"]
    )


def _score_chunk(
    model: ToxicityModel, sieve: np.ndarray, in_words: np.ndarray, chunk: pa.RecordBatch
) -> Columns:
    def compute_logit(features: np.ndarray) -> float:
        candidates = sorted_distinct(
            features[sieve.take(compute_slot_indices(features, _PREFILTER_BITS))]
        )
        indices = np.searchsorted(model.features, candidates).clip(
            max=len(model.features) - 1
        )
        weights = np.where(
            model.features[indices] == candidates, model.weights[indices], 0
        )
        return np.sum(weights * _FEATURE_VALUE_BY_DISTANCE[candidates & _DISTANCE_MASK])

    return {
        "score": sigmoid(
            np.array(
                [
                    compute_logit(features)
                    for features in _features(chunk["text"], in_words)
                ]
            )
        )
    }
