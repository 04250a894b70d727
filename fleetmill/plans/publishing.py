"""Load jobs: the six dashboard tables, and the end-to-end pipeline from input files to an evaluated model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lower, when

from fleetmill.model import metrics
from fleetmill.model.forest import (
    FULL_FOREST,
    Forest,
    ForestSettings,
    fit_forest,
    predict,
    rank_features,
)
from fleetmill.model.splits import get_held_out_rows, temporal_split, get_train_rows
from fleetmill.operators.corrections import NO_CORRECTIONS, Corrections
from fleetmill.operators.facts import FactTables
from fleetmill.operators.panel import LABEL, build_sorted_panel
from fleetmill.operators.quality import count_active_rows, compute_control_totals
from fleetmill.operators.sheets import conform_sheets, split_trips_and_orders
from fleetmill.plans.extract import unpacked
from fleetmill.plans.fleet import FleetDataset
from fleetmill.settings import ORDERS, PLAUSIBLE_YEARS, USAGE, YearRange
from fleetmill.sources.csv_exports import is_csv_file, read_csv_rows
from fleetmill.sources.filesystem import StoragePath
from fleetmill.sources.folders import FileSource, Paths
from fleetmill.sources.store import TableStore
from fleetmill.sources.tables import read_table
from fleetmill.sources.workbooks import DecodedWorkbooks, read_workbooks
from fleetmill.workspace import materialize, materialize_to_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineResult:
    """Output of a pipeline run: the table store, the model if one could be trained, and a human-readable summary."""

    store: TableStore
    forest: Forest | None
    summary: str


def build_dashboard_tables(facts: FactTables) -> dict[str, DataFrame]:
    """Build the six dashboard tables. The panel appears twice because dashboards reference it by two names."""
    panel_df = materialize(build_sorted_panel(facts.fct_mes_equipo_clean))
    transformed_tables = {name: getattr(facts, name) for name in FactTables.NAMES}
    return {
        **transformed_tables,
        "ml_equipo_mes": panel_df,
        "ml_equipo_mes_clean": panel_df,
    }


def run_from_files(
    spark: SparkSession,
    usage: Paths,
    orders: Paths,
    output_dir: str | None = None,
    years: YearRange = PLAUSIBLE_YEARS,
    settings: ForestSettings = FULL_FOREST,
    file_format: str = "parquet",
    corrections: Corrections = NO_CORRECTIONS,
    with_csv: bool = False,
) -> PipelineResult:
    """Read the input files, publish the six tables and the rejects, then train and evaluate the model.

    ``usage`` and ``orders`` each accept a file, a directory or a list of them. All files are read as workbooks, except
    that '.csv' files are read as CSV when ``with_csv`` is set. A missing path fails the run before anything is written.
    The tables are committed before training starts, so dashboards are up to date even if training fails.
    """
    exports = _read_exports(
        FileSource(spark, usage, USAGE), FileSource(spark, orders, ORDERS), with_csv
    )
    facts = FactTables(
        *split_trips_and_orders(conform_sheets(exports.rows, corrections)), years
    )
    store = TableStore(spark, output_dir)
    store.publish(
        {**build_dashboard_tables(facts), "rejects": exports.rejects}, file_format
    )

    split_df = temporal_split(store.read("ml_equipo_mes_clean"))
    model = fit_forest(get_train_rows(split_df), settings=settings)
    predictions_df = materialize(
        predict(model, get_held_out_rows(split_df)).select(LABEL, "prediction")
    )
    report_tables = {
        "model_report": metrics.classification_report(predictions_df),
        "model_confusion": metrics.confusion_matrix(predictions_df),
        "model_importance": rank_features(spark, model),
        "quality_counts": count_active_rows(store.read("fct_mes_equipo_clean")),
    }
    store.publish(report_tables, file_format)
    return PipelineResult(
        store, model, _format_summary(store, trained=model is not None)
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    corrections: Corrections = NO_CORRECTIONS,
    drop_repeats: bool = False,
) -> DataFrame:
    """Publish the six dashboard tables from the raw tables, and return control totals for the written data."""
    tables = build_dashboard_tables(
        FleetDataset(spark, data_dir, corrections=corrections).fact_tables(drop_repeats)
    )
    store = TableStore(spark, output_dir)
    store.publish(tables, file_format)
    return compute_control_totals({name: store.read(name) for name in tables})


def export_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six dashboard tables as XLSX files, and return control totals read back from those files."""
    return publish_tables(spark, data_dir, output_dir, "xlsx")


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULL_FOREST,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Run the full pipeline on the archived workbooks, and return the published labelled panel."""
    archive_df = read_table(spark, data_dir, "workbook_files")
    return _run_from_archive(
        archive_df, output_dir, settings, corrections, with_csv=False
    ).read("ml_equipo_mes_clean")


def mixed_delivery_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULL_FOREST,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Run the full pipeline on the archived workbooks and CSV exports, and return the published clean fact table."""

    def read_with_extension(extension: str, table_name: str) -> DataFrame:
        # Archived file names never contain a slash, so appending "/<extension>" cannot collide with another file.
        name = col("file_name")
        suffixed_name = when(lower(name).endswith(extension), name).otherwise(
            concat(name, lit(f"/{extension}"))
        )
        return read_table(spark, data_dir, table_name).withColumn(
            "file_name", suffixed_name
        )

    csv_files_df = read_with_extension(".csv", "csv_files").withColumn(
        "content", col("content").cast("binary")
    )
    archive_df = read_with_extension(".xlsx", "workbook_files").unionByName(
        csv_files_df
    )
    return _run_from_archive(
        archive_df, output_dir, settings, corrections, with_csv=True
    ).read("fct_mes_equipo_clean")


def _run_from_archive(
    archive_df: DataFrame,
    output_dir: str | None,
    settings: ForestSettings,
    corrections: Corrections,
    with_csv: bool,
) -> TableStore:
    spark = archive_df.sparkSession
    with unpacked(archive_df) as landing_dir:
        input_dirs = (
            str(StoragePath(spark, f"{landing_dir}/{kind}").make_folder())
            for kind in (USAGE, ORDERS)
        )
        result = run_from_files(
            spark,
            *input_dirs,
            output_dir,
            settings=settings,
            corrections=corrections,
            with_csv=with_csv,
        )
    log.info("%s", result.summary)
    return result.store


def _read_exports(
    usage: FileSource, orders: FileSource, with_csv: bool
) -> DecodedWorkbooks:
    is_csv = is_csv_file() if with_csv else lit(False)
    workbooks = read_workbooks(
        usage.where(~is_csv).read().unionByName(orders.where(~is_csv).read())
    )
    if not with_csv:
        return workbooks
    csv_rows_df = materialize_to_parquet(
        read_csv_rows(usage.where(is_csv)).unionByName(
            read_csv_rows(orders.where(is_csv))
        )
    )
    return workbooks._replace(
        rows=workbooks.rows.unionByName(csv_rows_df, allowMissingColumns=True)
    )


def _format_summary(store: TableStore, trained: bool) -> str:
    counts = store.read("quality_counts").first()
    lines = [
        f"Tables published in {store.folder}",
        f"Unreadable files and sheets: {store.read('rejects').count()}",
        f"Clean rows with orders: {counts.rows_with_orders}; with tonnage: {counts.rows_with_tonnage}",
    ]
    if not trained:
        return "\n".join(
            [*lines, "No forest was trained: the training rows don't hold both labels."]
        )
    confusion_rows = sorted(store.read("model_confusion").collect())
    confusion_lines = (
        f"actual {row.actual}, predicted {row.predicted}: {row.n_rows}"
        for row in confusion_rows
    )
    return "\n".join(
        [*lines, metrics.report_text(store.read("model_report")), *confusion_lines]
    )
