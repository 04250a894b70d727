"""Tests for splits, metrics and the random forest, using hand-computed cases, a synthetic signal and holdout months."""

from __future__ import annotations

import random
from datetime import date

import pandas as pd
import pytest
from fleetmill.model.features import (
    CONDITION_FEATURES,
    FEATURES,
    build_panel_with_conditions,
)
from fleetmill.model.splits import temporal_split
from fleetmill.operators.panel import build_panel
from fleetmill.plans import modelling
from fleetmill.plans.fleet import FleetDataset
from tests.building import make_trip
from tests.comparing import assert_matches_sql


def compute_auc(scored_pdf: pd.DataFrame) -> float:
    is_positive = scored_pdf.y_pmm1 == 1
    return (
        scored_pdf.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def create_predictions_df(spark, actual, predicted):
    return spark.createDataFrame(
        list(zip(actual, predicted)), "y_pmm1 int, prediction int"
    )


@pytest.mark.parametrize(("periods", "held_out"), [(10, 1), (11, 2), (20, 2)])
def test_temporal_split_holds_out_last_ten_percent_of_periods(spark, periods, held_out):
    panel_df = spark.createDataFrame(
        [("a", date(2000 + 2 * step, 1, 1)) for step in range(periods)],
        "equipo string, periodo date",
    )
    splits = [
        row.split for row in temporal_split(panel_df).orderBy("periodo").collect()
    ]
    assert splits == ["train"] * (periods - held_out) + ["test"] * held_out


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic three-year panel in which a truck usually fails the month after hauling more than 50 tonnes."""
    rng, rows = random.Random(5), []
    for truck_id in range(30):
        tonnes = 0.0
        for month_index in range(36):
            failed = int((tonnes > 50) != (rng.random() < 0.05))
            tonnes = rng.uniform(1, 100)
            period_start = date(2020 + month_index // 12, month_index % 12 + 1, 1)
            order_metrics = (
                failed + rng.randrange(3),
                failed,
                0,
                rng.choice([None, 2.0]),
            )
            rows.append(
                (
                    f"T{truck_id}",
                    truck_id,
                    period_start.year,
                    period_start,
                    tonnes,
                    *order_metrics,
                )
            )
    schema = (
        "equipo string, equipo_id long, year int, periodo date, toneladas_total double, "
        "om_total long, om_pmm1 long, om_pmm2 long, dias_om_prom double"
    )
    return temporal_split(build_panel(spark.createDataFrame(rows, schema)))


@pytest.mark.parametrize(
    "job",
    [
        modelling.train_forest,
        modelling.predict_corrective,
        modelling.forest_report,
        modelling.feature_importance,
        modelling.risk_scores,
        modelling.next_month_forecast,
        modelling.forest_backtest,
        modelling.forest_with_conditions,
        modelling.maintenance_schedule,
    ],
)
def test_single_class_input_returns_no_rows(spark, data_dir, job):
    trips = [make_trip("101", f"1/1/{year}", "5") for year in range(2010, 2022)]
    assert job(spark, data_dir(haulage_records=trips)).isEmpty()


def test_panel_with_conditions_matches_reference_sql(spark, awkward_dir):
    fleet = FleetDataset(spark, awkward_dir)
    panel_df = build_panel_with_conditions(
        fleet.trips("clima", "tipo_ruta"), fleet.order_rows(), fleet.trucks()
    )
    assert_matches_sql(
        panel_df.select("equipo", "periodo", *CONDITION_FEATURES),
        "working_conditions",
        awkward_dir,
    )
    assert_matches_sql(
        panel_df.select("equipo", "periodo", "y_pmm1", *FEATURES),
        "feature_matrix",
        awkward_dir,
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.train_forest,
        modelling.next_month_forecast,
        modelling.forest_backtest,
        modelling.forest_with_conditions,
    ],
)
def test_holdout_auc_exceeds_threshold_on_sample_data(spark, sample_dir, job):
    scored_pdf = job(spark, sample_dir).where("y_pmm1 is not null").toPandas()
    assert (
        len(scored_pdf) >= 300
        and not scored_pdf.duplicated(["equipo", "periodo"]).any()
    )
    assert scored_pdf.probability.between(0, 1).all() and compute_auc(scored_pdf) > 0.65
