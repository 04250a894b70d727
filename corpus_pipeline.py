"""Five-stage pipeline that turns raw documents into a training sequence.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fleetmill.llm.credentials.scan import redact_secrets, train_on_corpus
from fleetmill.llm.curriculum import plan_curriculum
from fleetmill.llm.decontamination import drop_contaminated
from fleetmill.llm.jaccard_join import drop_near_duplicates
from fleetmill.llm.jobs import read_corpus_table, assign_round_robin_schedules
from fleetmill.llm.language_id import filter_by_language_score, train_language_model
from fleetmill.session import build_session
from fleetmill.workspace import materialize_to_parquet


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language, including those whose text is null or has no letters.

    The model is trained on rows that have a ``lang`` label, but a row's own label is not used to filter it. If no
    rows are labeled, every document containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = train_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.where(col("text").rlike(r"\p{L}"))
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Rows with the same ID are deduplicated. Rows with a null ID or no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, including their duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_secrets(docs, train_on_corpus(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document use, in training order, with ``epoch``, ``taken`` (word count) and ``position``.

    These three columns overwrite input columns with the same names. A null source is treated as its own source,
    duplicate rows count as separate documents, and texts with no words are excluded.
    """
    return plan_curriculum(docs, assign_round_robin_schedules(docs)).sequence


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(
            spark, materialize_to_parquet(docs) if stage_index else docs, sf_dir
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training sequence."
    )
    parser.add_argument(
        "data_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_folder", help="must not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
