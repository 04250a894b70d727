"""Tests for the maintenance schedule."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import desc
from fleetmill.plans import modelling
from fleetmill.plans.fleet import FleetDataset

MONTH = date(2022, 2, 1)
ORDER_SCHEMA = (
    "orden long, equipo string, clase string, year int, month int, centro_trabajo string, "
    "horas double, costo double, falla boolean"
)


def test_sample_schedule_covers_active_trucks_and_prioritizes_by_expected_loss(
    spark, sample_dir
):
    schedule = modelling.maintenance_schedule(spark, sample_dir).toPandas()
    last_month = (
        FleetDataset(spark, sample_dir)
        .clean_months()
        .groupBy("periodo")
        .count()
        .orderBy(desc("periodo"))
        .first()
    )
    assert len(schedule) == schedule.equipo.nunique() == last_month["count"]
    serviced = schedule[schedule.status != "deferred"]
    assert not serviced.empty
    assert all(
        day.replace(day=1) == month
        for day, month in zip(serviced.service_day, serviced.periodo)
    )
    assert serviced.expected_loss.sum() == pytest.approx(
        schedule.expected_loss.nlargest(len(serviced)).sum()
    )
