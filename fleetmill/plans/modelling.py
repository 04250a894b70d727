"""ML jobs: prepare the panel dataset, train and evaluate the random forest, and apply its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmill.model import features, forecast, metrics, splits
from fleetmill.model.forest import (
    FOLD_FOREST,
    FULL_FOREST,
    ForestSettings,
    fit_forest,
    predict,
    rank_features,
    store_forest,
    stored_forest,
)
from fleetmill.model.schedule import USUAL_PLANNING, PlanningSettings, plan_maintenance
from fleetmill.model.splits import get_held_out_rows, get_train_rows
from fleetmill.operators.joins import broadcast_if_small, null_safe_join
from fleetmill.operators.panel import LABEL, PANEL_KEY, build_panel, lag_name
from fleetmill.plans.fleet import FleetDataset
from fleetmill.sources.filesystem import StoragePath
from fleetmill.sources.store import TableStore
from fleetmill.workspace import materialize


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel by time, holding out the last 10% of the months."""
    return (
        FleetDataset(spark, data_dir)
        .split_panel(LABEL)
        .select(*PANEL_KEY, LABEL, "cutoff", "split")
    )


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel 80/20 in truck order, the fallback when the history is too short for a temporal split."""
    return splits.positional_split(
        FleetDataset(spark, data_dir).panel().select(*PANEL_KEY, LABEL)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the six unscaled features for each truck-month."""
    return features.feature_matrix(FleetDataset(spark, data_dir).panel()).select(
        *PANEL_KEY, LABEL, *features.FEATURES
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six features scaled by their standard deviations in the training set."""
    scaled_df = features.scale_features(
        FleetDataset(spark, data_dir).split_panel(*features.FEATURES)
    )
    return scaled_df.select(*PANEL_KEY, LABEL, "split", *features.FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the training set contains both classes, and return balanced class weights."""
    return features.class_weights(
        get_train_rows(FleetDataset(spark, data_dir).split_panel(LABEL))
    )


def trainable_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row, even for an empty panel, with the training row count and whether a model can be fitted."""
    return features.check_trainability(
        get_train_rows(FleetDataset(spark, data_dir).split_panel(LABEL))
    )


def baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix for the baseline, which predicts that a truck that failed last time fails again."""
    return metrics.confusion_matrix(_predict_baseline(FleetDataset(spark, data_dir)))


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 for the persistence baseline that a model must outperform."""
    return metrics.classification_report(
        _predict_baseline(FleetDataset(spark, data_dir))
    )


def train_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Train the random forest on the earlier months, save it, and score the holdout set."""
    split_df = FleetDataset(spark, data_dir).split_panel(*features.FEATURES)
    store = TableStore(spark, output_dir)
    model = fit_forest(get_train_rows(split_df), settings=settings)
    store_forest(store, model)
    return predict(model, get_held_out_rows(split_df)).select(
        *PANEL_KEY, LABEL, "probability", "prediction"
    )


def predict_corrective(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Score every truck-month with the model saved in ``output_dir``, training one first if none exists."""
    split_df = FleetDataset(spark, data_dir).split_panel(*features.FEATURES)
    store = TableStore(spark, output_dir)
    model = stored_forest(store)
    if model is None:
        model = fit_forest(get_train_rows(split_df), settings=settings)
        store_forest(store, model)
    return predict(model, split_df).select(
        *PANEL_KEY, "split", LABEL, "probability", "prediction"
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Return the saved model's confusion matrix on the current holdout set."""
    return metrics.confusion_matrix(
        get_held_out_rows(predict_corrective(spark, data_dir, output_dir, settings))
    )


def classification_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Return the saved model's precision, recall and F1 on the current holdout set, to check if it needs retraining."""
    return metrics.classification_report(
        get_held_out_rows(predict_corrective(spark, data_dir, output_dir, settings))
    )


def forest_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Evaluate the random forest on the holdout set, and save the report as a table and a text file."""
    split_df = FleetDataset(spark, data_dir).split_panel(*features.FEATURES)
    store = TableStore(spark, output_dir)
    predictions_df = predict(
        fit_forest(get_train_rows(split_df), settings=settings),
        get_held_out_rows(split_df),
    )
    store.publish({"forest_report": metrics.evaluation(predictions_df).drop("occurs")})
    report_df = store.read("forest_report")
    with store.transaction():
        store.attach(
            "forest_report.txt",
            lambda path: StoragePath(spark, path).create_text(
                metrics.report_text(report_df)
            ),
        )
    return report_df


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = FULL_FOREST
) -> DataFrame:
    """Rank the six features by random forest feature importance."""
    return rank_features(
        spark,
        fit_forest(
            get_train_rows(FleetDataset(spark, data_dir).split_panel()),
            settings=settings,
        ),
    )


def risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Train and save a model, score each truck's latest month with the reloaded model, and publish the risk ranking."""
    store = TableStore(spark, output_dir)
    split_df = splits.temporal_split(
        materialize(
            build_panel(
                FleetDataset(spark, data_dir).fact_tables().fct_mes_equipo_clean
            )
        )
    )
    store_forest(store, fit_forest(get_train_rows(split_df), settings=settings))
    store.publish(
        {"risk_scores": forecast.rank_by_risk(stored_forest(store), split_df)}
    )
    return store.read("risk_scores")


def next_month_forecast(
    spark: SparkSession, data_dir: str, settings: ForestSettings = FULL_FOREST
) -> DataFrame:
    """Forecast corrective maintenance for next month and the holdout months, using only prior-month features."""
    return forecast.forecast_next_month(
        FleetDataset(spark, data_dir).split_panel(), settings
    )


def forest_backtest(
    spark: SparkSession, data_dir: str, settings: ForestSettings = FOLD_FOREST
) -> DataFrame:
    """Backtest the model with yearly retraining, to check its performance as the fleet changed."""
    return forecast.backtest(FleetDataset(spark, data_dir).panel(), settings)


def forest_with_conditions(
    spark: SparkSession, data_dir: str, settings: ForestSettings = FULL_FOREST
) -> DataFrame:
    """Score the holdout set with a model that also uses weather, route type and truck age as features."""
    fleet = FleetDataset(spark, data_dir)
    panel_df = features.build_panel_with_conditions(
        fleet.trips("clima", "tipo_ruta"), fleet.order_rows(), fleet.trucks()
    )
    feature_cols = (*features.FEATURES, *features.CONDITION_FEATURES)
    split_df = splits.temporal_split(
        materialize(panel_df.select(*PANEL_KEY, LABEL, *feature_cols))
    )
    model = fit_forest(get_train_rows(split_df), feature_cols, settings)
    predictions_df = predict(model, get_held_out_rows(split_df))
    return predictions_df.select(
        *PANEL_KEY, LABEL, *features.CONDITION_FEATURES, "probability", "prediction"
    )


def maintenance_schedule(
    spark: SparkSession,
    data_dir: str,
    planning: PlanningSettings = USUAL_PLANNING,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Schedule next month's preventive maintenance, prioritizing trucks by failure probability and cost."""
    fleet = FleetDataset(spark, data_dir)
    return plan_maintenance(
        _predict_next_month_risk(fleet, settings), fleet.latest_orders(), planning
    )


def book_offered_slots(
    spark: SparkSession,
    data_dir: str,
    planning: PlanningSettings = USUAL_PLANNING,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Book the workshop slots offered for next month, using the downtime cost of each truck model."""
    fleet = FleetDataset(spark, data_dir)
    costs_df = null_safe_join(
        fleet.trucks(), broadcast_if_small(fleet.raw("downtime_costs")), ["modelo"]
    )
    risk_df = _predict_next_month_risk(fleet, settings).join(
        costs_df.select("equipo", "costo_hora"), "equipo", "left"
    )
    return plan_maintenance(
        risk_df, fleet.latest_orders(), planning, offers=fleet.raw("workshop_capacity")
    )


def _predict_next_month_risk(
    fleet: FleetDataset, settings: ForestSettings
) -> DataFrame:
    next_month_df = forecast.forecast_next_month(fleet.split_panel(), settings).where(
        col("split") == forecast.NEXT
    )
    return next_month_df.select(*PANEL_KEY, col("probability").alias("risk"))


def _predict_baseline(fleet: FleetDataset) -> DataFrame:
    return metrics.failed_last_time(
        get_held_out_rows(fleet.split_panel(lag_name("om_pmm1")))
    )
