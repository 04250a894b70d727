"""Tests for the physical plan properties that the jobs rely on to handle large and skewed data."""

from __future__ import annotations

import re

import pytest

from fleetmill.plans.catalog import JOBS
from fleetmill.plans.fleet import FleetDataset
from tests.building import session_settings
from tests.comparing import get_query_plan


def test_clean_fact_shuffles_once_and_parses_each_trip_once(spark, sample_dir):
    plan = get_query_plan(FleetDataset(spark, sample_dir).clean_months())
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert (
        "ReadSchema: struct<tractor:string,fecha_de_movimiento:string,peso_neto:string>"
        in plan
    )
    assert (
        plan.count("regexp_replace(fecha_de_movimiento")
        == plan.count("regexp_extract_all(peso_neto")
        == 1
    )


def test_indicators_prune_unused_columns(spark, sample_dir):
    columns = "orden:bigint,equipo:string,clase_de_orden:string,fecha_inicio:string,loaded_at:timestamp_ntz"
    assert f"ReadSchema: struct<{columns}>" in get_query_plan(
        JOBS["mtbf"](spark, sample_dir)
    )


def test_maintenance_detail_derives_salts_from_fact_table(spark, sample_dir):
    assert (
        get_query_plan(JOBS["maintenance_detail"](spark, sample_dir)).count(
            "work_orders.parquet"
        )
        == 1
    )


@pytest.mark.parametrize("job", ["latest_orders", "worst_equipment_by_year"])
def test_top_n_per_key_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_query_plan(JOBS[job](spark, sample_dir)),
    )


def test_lags_and_final_sort_share_one_shuffle(spark, sample_dir):
    assert re.findall(
        r"\bExchange (\w+)", get_query_plan(JOBS["ml_table"](spark, sample_dir))
    ) == ["rangepartitioning"]


@pytest.mark.parametrize(
    "job",
    [
        "availability",
        "repeat_failures",
        "usage_between_failures",
        "preventive_effectiveness",
        "stops_before_failure",
        "unplanned_stop_hours",
        "haulage_during_downtime",
        "order_backlog",
        "notice_response",
        "corrective_rate",
        "positional_split",
        "fleet_monthly_kpis",
        "baseline_report",
        "conform_sheets",
        "union_sheets",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, sample_dir, job
):
    plan = get_query_plan(JOBS[job](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize(
    "job",
    ["filter_valid_period", "latest_orders", "standardize_units", "conform_sheets"],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, job):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_query_plan(JOBS[job](spark, sample_dir), "codegen"),
        )
    assert 0 < max(map(int, method_sizes)) <= 8000
