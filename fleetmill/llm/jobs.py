"""Jobs that run each corpus operator on a full table in a data directory, using the production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from fleetmill.llm.credentials.patterns import SECRET_PATTERNS
from fleetmill.llm.credentials.scan import TAGGED_KIND, scan_secrets, train_on_corpus
from fleetmill.llm.curriculum import plan_curriculum, word_count
from fleetmill.llm.decontamination import find_contamination
from fleetmill.llm.jaccard_join import find_jaccard_components
from fleetmill.llm.language_id import identify_languages, train_language_model
from fleetmill.llm.lattice import Vocabulary
from fleetmill.llm.license_templates import load_standard_templates
from fleetmill.llm.licenses import scan_licenses
from fleetmill.llm.lm_scoring import score_documents, train_lattice_model
from fleetmill.llm.neighbours import find_nearest_neighbours
from fleetmill.llm.toxicity import score_toxicity, train_toxicity_model
from fleetmill.llm.url_filters import classify_captures
from fleetmill.operators.joins import join_dimension
from fleetmill.operators.ordering import add_row_numbers
from fleetmill.workspace import materialize_to_parquet

VOCABULARY_FILE = "piece_bpe_32k.model"

# Weights at the start, middle and end of training: decreasing, constant and increasing. They average 5, 2 and 1.
SCHEDULES = [[7.0, 5.0, 3.0], [2.0, 2.0, 2.0], [0.5, 0.75, 2.0]]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lattice_scores(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a subword model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=7)
    vocabulary = Vocabulary.read(
        vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return _with_held_out_flag(
        score_documents(
            docs, train_lattice_model(docs.where(~is_held_out), vocabulary)
        ),
        is_held_out,
    )


def source_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each source file's licence from its own notice or the nearest licence file up the directory tree."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "source_files"),
        load_standard_templates(spark),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from the benchmark, and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    digest = sha2(
        array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    contamination = find_contamination(docs, benchmark)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and span count with a model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return _with_held_out_flag(
        predictions.withColumn("n_spans", size("spans")).drop("spans"), is_held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on four of five folds of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _is_in_fold(0, of=5)
    return _with_held_out_flag(
        score_toxicity(docs, train_toxicity_model(docs, labels.where(~is_held_out))),
        is_held_out,
    )


def assign_round_robin_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``SCHEDULES`` to the sources round-robin, ordered by source name with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number", start=0
    )
    return sources.select(
        "source", get(lit(SCHEDULES), (col("number") % 3).cast("int")).alias("weights")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document and its first position in training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize_to_parquet(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    curriculum = plan_curriculum(
        doc_sizes, assign_round_robin_schedules(doc_sizes), size=col("size")
    )
    usage = curriculum.sequence.unionByName(
        doc_sizes.withColumn("taken", lit(0)), allowMissingColumns=True
    )
    totals = usage.groupBy(*doc_sizes.columns).agg(
        F.sum("taken").alias("taken"), F.min("position").alias("first_position")
    )
    with_targets = join_dimension(
        totals, curriculum.targets, ["source"], spread_by="doc_id", counted_in=doc_sizes
    )
    return with_targets.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind, a digest of the pattern matches and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(docs, train_on_corpus(docs)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(
            format_spans(
                F.filter("secrets", lambda secret: secret.kind != TAGGED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(TAGGED_KIND),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return find_jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).drop("n_rows")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each web capture, using the block list as of its fetch time."""
    return classify_captures(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("captures", "block_list")
        )
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _with_held_out_flag(results: DataFrame, is_held_out: Column) -> DataFrame:
    return results.select(
        "doc_id", is_held_out.alias("held_out"), *results.drop("doc_id").columns
    )
