"""Run a corpus job on the tables in a data folder and write the full result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from fleetmill.llm import jobs
from fleetmill.session import build_session

JOB_INPUT_TABLES = {
    jobs.lattice_scores: ["documents"],
    jobs.source_licenses: ["source_files"],
    jobs.benchmark_overlap: ["documents", "benchmark"],
    jobs.document_languages: ["documents"],
    jobs.toxicity_scores: ["documents", "labels"],
    jobs.source_mix: ["documents"],
    jobs.secret_spans: ["documents"],
    jobs.similar_embeddings: ["embeddings"],
    jobs.near_duplicate_groups: ["documents"],
    jobs.url_verdicts: ["captures", "block_list"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.job(build_session(), options.data_dir).write.parquet(options.output)
    except AnalysisException as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, tables in JOB_INPUT_TABLES.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="holds " + " and ".join(f"{name}.parquet" for name in tables),
        )
        subparser.add_argument("output", help="must not exist yet")
        subparser.set_defaults(job=job)
    return parser
