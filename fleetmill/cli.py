"""Maintenance analytics for a haulage fleet, on Apache Spark."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple, replace
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException

from fleetmill.functions.dates import DATE_FORMAT_RULES, DateFormatRule
from fleetmill.functions.equipment import numbered_key
from fleetmill.model.forest import FULL_FOREST, ForestSettings, store_forest
from fleetmill.operators.corrections import NO_CORRECTIONS, Corrections
from fleetmill.operators.history import fact_as_known
from fleetmill.plans.catalog import JOBS
from fleetmill.plans.publishing import run_from_files
from fleetmill.plans.streams import STREAMS
from fleetmill.session import build_session
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange
from fleetmill.sources.filesystem import StoragePath
from fleetmill.sources.formats import FORMATS
from fleetmill.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"fleetmill: {error}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="folder of the raw Parquet tables")
    run_parser.add_argument(
        "--output",
        help="store the result and the job's own tables here, instead of showing a few rows",
    )
    run_parser.add_argument("--format", choices=FORMATS, default="parquet")
    run_parser.add_argument(
        "--drop-repeats",
        action="store_true",
        help="count repeated trips and each order once",
    )
    _add_ingest_and_model_options(run_parser)

    etl_parser = add_command("etl", _run_etl)
    etl_parser.add_argument("usage", help="file or folder of haulage records")
    etl_parser.add_argument("orders", help="file or folder of work orders")
    etl_parser.add_argument("output")
    etl_parser.add_argument("--more-usage", nargs="+", default=[], metavar="PATH")
    etl_parser.add_argument("--more-orders", nargs="+", default=[], metavar="PATH")
    etl_parser.add_argument(
        "--csv",
        action="store_true",
        help="read files named .csv too, instead of rejecting them",
    )
    etl_parser.add_argument("--format", choices=FORMATS, default="parquet")
    etl_parser.add_argument(
        "--years",
        type=int,
        nargs=2,
        default=astuple(PLAUSIBLE_YEARS),
        metavar=("FIRST", "LAST"),
    )
    _add_ingest_and_model_options(etl_parser)

    as_of_parser = add_command("as-of", _publish_as_of)
    as_of_parser.add_argument(
        "output", help="where the fact_history job has stored its table"
    )
    as_of_parser.add_argument(
        "moment", type=datetime.fromisoformat, help="such as 2023-06-30T23:59"
    )
    as_of_parser.add_argument("--format", choices=FORMATS, default="parquet")

    follow_parser = add_command("follow", _run_stream)
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "feed_dir",
        help="folder with one subfolder per raw table, or per kind of workbook",
    )
    follow_parser.add_argument("output")
    follow_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop once caught up",
    )

    tables_parser = add_command("tables", _show_table_locations)
    tables_parser.add_argument("output")
    tables_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that are no longer needed instead",
    )
    return parser


def _add_ingest_and_model_options(parser: ArgumentParser) -> None:
    corrections_group = parser.add_argument_group("corrections")
    role_help = (
        "such as: orders date fecha_creacion; a COLUMN of - leaves the role unbound"
    )
    corrections_group.add_argument(
        "--role",
        nargs=3,
        action="append",
        metavar=("KIND", "ROLE", "COLUMN"),
        help=role_help,
    )
    corrections_group.add_argument(
        "--key-digits",
        type=int,
        metavar="N",
        help="a number of N digits or more is the truck's key",
    )
    corrections_group.add_argument(
        "--date-form",
        choices=DATE_FORMAT_RULES,
        action="append",
        help="accept this form of dates too",
    )
    rewrite_help = "accept dates that this replacement turns into a standard form"
    corrections_group.add_argument(
        "--date-rewrite",
        nargs=2,
        action="append",
        metavar=("REGEX", "TEXT"),
        help=rewrite_help,
    )

    forest_group = parser.add_argument_group("forest")
    for option in ("--trees", "--max-depth", "--rows-per-tree"):
        forest_group.add_argument(option, type=int, metavar="N")


def _build_corrections(options: Namespace) -> Corrections:
    roles: dict[str, dict[str, str | None]] = {}
    for kind, role, column in options.role or ():
        roles.setdefault(kind, {})[role] = None if column == "-" else column
    date_rules = [DateFormatRule(*rewrite) for rewrite in options.date_rewrite or ()]
    date_rules += [DATE_FORMAT_RULES[name] for name in options.date_form or ()]
    key_fn = (
        partial(numbered_key, digits=options.key_digits)
        if options.key_digits
        else NO_CORRECTIONS.key
    )
    return Corrections(roles, key_fn, tuple(date_rules))


def _build_forest_settings(
    options: Namespace, defaults: ForestSettings
) -> ForestSettings:
    overrides = {
        name: getattr(options, name) for name in ("trees", "max_depth", "rows_per_tree")
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _list_jobs(options: Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: Namespace) -> None:
    """Run one job on a folder of raw tables."""
    spark, job = build_session(), JOBS[options.job]
    parameters = inspect.signature(job).parameters
    default_forest_settings = (
        parameters["settings"].default if "settings" in parameters else FULL_FOREST
    )
    values_and_defaults = {
        "corrections": (_build_corrections(options), NO_CORRECTIONS),
        "settings": (
            _build_forest_settings(options, default_forest_settings),
            default_forest_settings,
        ),
        "drop_repeats": (options.drop_repeats, False),
    }
    overrides = {
        name: value
        for name, (value, default) in values_and_defaults.items()
        if value != default
    }
    if unsupported := overrides.keys() - parameters.keys():
        raise ValueError(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    candidate_kwargs = {
        "output_dir": options.output,
        "file_format": options.format,
        **overrides,
    }
    job_kwargs = {
        name: value for name, value in candidate_kwargs.items() if name in parameters
    }
    StoragePath(spark, options.data_dir).require_folder()
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.output is None:
        result_df.show(truncate=40)
        return
    store = TableStore(spark, options.output)
    # Avoid a duplicate write when the result is a table the job has already stored.
    name = next(
        (
            name
            for name in store.table_names
            if result_df.sameSemantics(store.read(name))
        ),
        None,
    )
    if name is None or options.format != "parquet":
        name = options.job
        store.publish({name: result_df}, options.format)
    print(*store.folders(name), sep="\n")


def _run_etl(options: Namespace) -> None:
    """Ingest workbooks and CSV exports, publish the tables, and train, evaluate and save a random forest."""
    etl_result = run_from_files(
        build_session(),
        [options.usage, *options.more_usage],
        [options.orders, *options.more_orders],
        options.output,
        YearRange(*options.years),
        _build_forest_settings(options, FULL_FOREST),
        options.format,
        _build_corrections(options),
        options.csv,
    )
    store_forest(etl_result.store, etl_result.forest)
    print(etl_result.summary)


def _publish_as_of(options: Namespace) -> None:
    """Publish a point-in-time snapshot of the monthly fact table from the stored history."""
    spark = build_session()
    store = TableStore(spark, options.output)
    if "fact_history" not in store.table_names:
        raise FileNotFoundError(
            f"{options.output} has no fact_history; run that job first"
        )
    store.publish(
        {"fact_as_known": fact_as_known(store.read("fact_history"), options.moment)},
        options.format,
    )
    print(*store.folders("fact_as_known"))


def _run_stream(options: Namespace) -> None:
    """Stream new files from an input folder into a stored table."""
    store = TableStore(build_session(), options.output)
    STREAMS[options.stream](options.feed_dir, store, options.every).awaitTermination()


def _show_table_locations(options: Namespace) -> None:
    """Show the current data locations of each table in an output folder."""
    spark = build_session()
    StoragePath(spark, options.output).require_folder()
    store = TableStore(spark, options.output)
    current_locations = (
        f"{name}\t{folder}"
        for name in store.table_names
        for folder in store.folders(name)
    )
    for line in store.superseded() if options.superseded else current_locations:
        print(line)
