"""Tests for Weibull fits and approximate aggregates, checked against exact calculations on the full data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import month, year

from fleetmill.operators.lifetimes import fit_weibull
from fleetmill.operators.sketches import (
    build_activity_sketches,
    estimate_activity,
    estimate_repair_quantiles,
)
from fleetmill.plans import dashboards, reliability
from fleetmill.plans.sql import load_statement
from tests.comparing import assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fit_reference_weibull(seconds, failed) -> tuple:
    hours = np.array(seconds) / 3600
    failed = np.array(failed)
    counts = int(failed.sum()), int((~failed).sum())
    if len(set(hours[failed])) < 2:
        return *counts, None, None, None
    log_times = np.log(hours / hours.max())
    low = 1e-3
    high = 1e12
    for _ in range(200):
        shape = math.sqrt(low * high)
        gradient = (
            1 / shape
            + log_times[failed].mean()
            - np.average(log_times, weights=np.exp(shape * log_times))
        )
        low, high = (shape, high) if gradient > 0 else (low, shape)
    scale = float(
        hours.max() * (np.exp(shape * log_times).sum() / failed.sum()) ** (1 / shape)
    )
    return (
        *counts,
        shape,
        scale,
        math.exp(-math.exp(min(700, shape * math.log(720 / scale)))),
    )


def test_component_weibull_fits_match_reference(spark, folder):
    lifetimes_sql = load_statement("component_spells")
    sql = f"SELECT componente, list(seconds), list(failed) FROM ({lifetimes_sql}) WHERE seconds > 0 GROUP BY ALL"
    expected = [
        (component, *fit_reference_weibull(*lifetimes))
        for component, *lifetimes in rows_of(run_sql(sql, folder))
    ]
    assert_same_rows(reliability.weibull_reliability(spark, folder).collect(), expected)


def test_fit_weibull_handles_extreme_shapes(spark):
    rng = np.random.default_rng(0)
    samples_by_shape = {
        str(shape): np.ceil(rng.weibull(shape, 3000) * 1e7)
        for shape in (0.3, 1, 4, 300)
    }
    groups = {
        name: (np.minimum(durations, 1.001e7).tolist(), (durations < 1.001e7).tolist())
        for name, durations in samples_by_shape.items()
    }
    groups["a second apart"] = [86400.0, 86401.0, 5.0], [True, True, False]
    groups["a century apart"] = [1.0, 2.0, 3e9], [True, True, False]
    groups["one length"] = [60.0, 60.0, 99.0], [True, True, False]
    groups["never failed"] = [60.0, 99.0], [False, False]

    rows = [
        (name, *lifetime)
        for name, lifetimes in groups.items()
        for lifetime in zip(*lifetimes)
    ]
    fits = fit_weibull(
        spark.createDataFrame(rows, "componente string, seconds double, failed boolean")
    ).collect()
    assert_same_rows(
        fits,
        [
            (name, *fit_reference_weibull(*lifetimes))
            for name, lifetimes in groups.items()
        ],
    )
    assert all(
        fit.shape == pytest.approx(float(fit.componente), rel=0.1)
        for fit in fits
        if fit.componente in samples_by_shape
    )


def assert_quantiles(values, estimates, probabilities, tolerance):
    sorted_values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        ranks = range(
            bisect_left(sorted_values, estimate) + 1,
            bisect_right(sorted_values, estimate) + 1,
        )
        assert any(
            abs(rank - probability * len(values)) <= tolerance * len(values) + 1
            for rank in ranks
        )


def test_repair_quantiles_are_within_tolerance(spark, folder):
    orders_sql = load_statement("latest_orders")
    sql = f"SELECT tipo_averia, list(horas) FROM ({orders_sql}) WHERE falla AND horas IS NOT NULL GROUP BY ALL"
    hours_by_fault = dict(rows_of(run_sql(sql, folder)))
    actual = reliability.approx_repair_quantiles(spark, folder).collect()
    assert_same_rows(
        (row[:2] for row in actual),
        [(fault, len(values)) for fault, values in hours_by_fault.items()],
    )
    for fault, _, *estimates in actual:
        assert_quantiles(hours_by_fault[fault], estimates, (0.5, 0.9, 0.99), 0.005)


def test_repair_quantiles_are_within_tolerance_for_large_group(spark):
    orders_df = spark.range(200_000).selectExpr(
        "'FUGA' AS tipo_averia", "true AS falla", "double(id * 7919 % 200000) AS horas"
    )
    assert_quantiles(
        range(200_000),
        estimate_repair_quantiles(orders_df).first()[2:],
        (0.5, 0.9, 0.99),
        0.005,
    )


def test_payload_quantiles_are_within_tolerance(spark, folder):
    sql = f"""
        SELECT equipo, capacidad_t, list(toneladas)
        FROM ({load_statement("conform_haulage")}) LEFT JOIN ({load_statement("registered_trucks")}) USING (equipo)
        WHERE equipo <> '' AND toneladas > 0 GROUP BY ALL"""
    trucks = {
        truck: (capacity, payloads)
        for truck, capacity, payloads in rows_of(run_sql(sql, folder))
    }
    actual = dashboards.approx_payload_quantiles(spark, folder).collect()
    assert_same_rows(
        (row[:3] for row in actual),
        [
            (truck, len(payloads), capacity)
            for truck, (capacity, payloads) in trucks.items()
        ],
    )
    for truck, _, _, *estimates in actual:
        assert_quantiles(trucks[truck][1], estimates, (0.05, 0.5, 0.95), 0.01)


def test_active_equipment_estimates_are_within_tolerance(spark, folder):
    sql = f"""
        SELECT ['month', 'year', NULL, 'all'][grouping(year, month) + 1], year, month,
            count(*), count(DISTINCT equipo), count(DISTINCT (equipo, fecha::DATE))
        FROM ({load_statement("conform_haulage")}) WHERE equipo <> '' AND year BETWEEN 2000 AND 2100
        GROUP BY ROLLUP (year, month) HAVING count(*) > 0"""
    exact_counts = {row[:4]: row[4:] for row in rows_of(run_sql(sql, folder))}
    actual = dashboards.approx_active_equipment(spark, folder).collect()
    assert_same_rows((row[:4] for row in actual), exact_counts)
    assert all(
        row[4:] == pytest.approx(exact_counts[row[:4]], rel=0.05, abs=2)
        for row in actual
    )


def test_monthly_sketch_size_is_bounded_for_large_fleet(spark):
    trips_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS equipo", "date_add('2021-01-31', int(id % 3)) AS fecha"
    )
    sketches_df = build_activity_sketches(
        trips_df.withColumns({"year": year("fecha"), "month": month("fecha")})
    )
    assert all(
        len(row.trucks) + len(row.truck_days) < 40_000 for row in sketches_df.collect()
    )
    assert estimate_activity(sketches_df).where("level = 'all'").first()[
        4:
    ] == pytest.approx((100_000, 300_000), rel=0.05)


def test_activity_estimates_ignore_duplicates_and_row_order(spark):
    trips_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "string(id) AS equipo",
        "2021 AS year",
        "if(id < 900, 1, 2) AS month",
        "date'2021-01-01' AS fecha",
    )
    baseline_df, duplicated_df = (
        estimate_activity(build_activity_sketches(df))
        for df in (trips_df, trips_df.union(trips_df).repartition(5))
    )
    assert_same_rows(
        baseline_df.drop("trips").collect(), duplicated_df.drop("trips").collect()
    )
