"""Tests for incremental table updates with late-arriving data, replayed batches and failed commits."""

from __future__ import annotations

from datetime import datetime

import pytest

from fleetmill.incremental.equipment import EQUIPMENT_TABLE, upsert_equipment
from fleetmill.incremental.facts import LEDGER_TABLE, refresh_fact, read_fact
from fleetmill.incremental.orders import CURRENT_ORDERS_TABLE, upsert_orders
from fleetmill.plans import refresh
from fleetmill.sources.store import TableStore
from fleetmill.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.building import inject_commit_failure, make_order, make_raw_df, make_trip
from tests.comparing import assert_matches_sql, assert_same_rows

JANUARY, FEBRUARY, MARCH = (datetime(2022, month, 1) for month in (1, 2, 3))


def create_raw_exports(spark, trips=(), orders=()):
    return make_raw_df(spark, "haulage_records", trips), make_raw_df(
        spark, "work_orders", orders
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def upsert_and_list_partitions(*order_numbers: int) -> set[str]:
        store = TableStore(spark, tmp_path)
        upsert_orders(
            store,
            make_raw_df(
                spark,
                "work_orders",
                [
                    make_order(order_number, "101", None)
                    for order_number in order_numbers
                ],
            ),
        )
        return set(store.folders(CURRENT_ORDERS_TABLE.name))

    assert upsert_and_list_partitions() == set()
    before = upsert_and_list_partitions(*range(0, 10**12, 10**10))
    after = upsert_and_list_partitions(10**10, 10**10 + 1)
    assert 10 < len(before) < 30 and len(before - after) == 1
    assert TableStore(spark, tmp_path).read(CURRENT_ORDERS_TABLE).count() == 101


def test_refresh_applies_order_updates_atomically_and_idempotently(spark, tmp_path):
    initial_batch = create_raw_exports(
        spark,
        [make_trip("101", "1/1/2021", "5", loaded_at=FEBRUARY)],
        [make_order(1, "102", "PMM1", "1/2/2021", "3/2/2021", loaded_at=FEBRUARY)],
    )
    update_batch = create_raw_exports(
        spark,
        [make_trip("101", "1/3/2021", "7", loaded_at=MARCH)],
        [make_order(1, "101", "PMM2", "1/3/2021", loaded_at=MARCH)],
    )
    stale_batch = create_raw_exports(
        spark, orders=[make_order(1, "103", "PMM1", "1/4/2021", loaded_at=JANUARY)]
    )
    january_row = ("101", 2021, 1, 5.0, 1, 0, 0, 0, None)

    refresh_fact(TableStore(spark, tmp_path), *initial_batch)
    january_paths = TableStore(spark, tmp_path).folders(LEDGER_TABLE.name, {202101})
    with inject_commit_failure(), pytest.raises(OSError):
        refresh_fact(TableStore(spark, tmp_path), *update_batch)
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        read_fact(store).collect(),
        [january_row, ("102", 2021, 2, 0.0, None, 1, 1, 0, 2.0)],
    )

    for batch in (update_batch, update_batch, stale_batch):
        refresh_fact(store, *batch)
    assert store.folders(LEDGER_TABLE.name, {202101}) == january_paths
    refresh_fact(store, *initial_batch)
    assert_same_rows(
        read_fact(store).collect(),
        [january_row, ("101", 2021, 3, 7.0, 1, 1, 0, 1, None)],
    )


def test_resumed_job_ingests_late_rows_at_or_before_watermark(
    spark, data_dir, tmp_path
):
    trips = [make_trip("101", "1/1/2021", "10", loaded_at=MARCH)]
    late_trips = [
        make_trip("101", "2/1/2021", "20", loaded_at=MARCH),
        make_trip("100", "2/1/2021", "4", loaded_at=JANUARY),
    ]
    initial_dir = data_dir(haulage_records=trips)
    late_orders = [make_order(1, "202", "PMM1", "1/1/2021", loaded_at=MARCH)]
    full_dir = data_dir(haulage_records=trips + late_trips, work_orders=late_orders)
    for input_dir in (initial_dir, full_dir, full_dir):
        fact_rows = refresh.incremental_fact_refresh(
            spark, input_dir, tmp_path
        ).collect()
        equipment_ids = (
            refresh.stable_equipment_ids(spark, input_dir, tmp_path)
            .select("equipo", "equipo_id")
            .collect()
        )

    expected = [
        ("100", 2021, 1, 4.0, 1, 0, 0, 0, None),
        ("101", 2021, 1, 30.0, 2, 0, 0, 0, None),
        ("202", 2021, 1, 0.0, None, 1, 1, 0, None),
    ]
    assert_same_rows(fact_rows, expected)
    assert dict(equipment_ids) == {"101": 1, "100": 2, "202": 3}


def test_surrogate_keys_are_stable_when_new_truck_sorts_first(spark):
    store = TableStore(spark)
    first_batch = create_raw_exports(
        spark,
        [
            make_trip("900", None, None, loaded_at=JANUARY),
            make_trip("--", None, None, loaded_at=JANUARY),
        ],
    )
    second_batch = create_raw_exports(
        spark,
        [make_trip("TM-900", None, None, loaded_at=MARCH)],
        [make_order(1, "100", None, loaded_at=FEBRUARY)],
    )
    for batch in (first_batch, second_batch, first_batch):
        upsert_equipment(store, *batch)
    assert_same_rows(
        store.read(EQUIPMENT_TABLE).collect(),
        [("900", 1, JANUARY, MARCH), ("100", 2, FEBRUARY, FEBRUARY)],
    )


@pytest.mark.parametrize(
    "job", [refresh.incremental_fact_refresh, refresh.stable_equipment_ids]
)
def test_job_resumes_after_rows_are_appended_to_raw_tables(
    spark, data_dir, tmp_path, job
):
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables(seed=8).items()
        if name in ("haulage_records", "work_orders")
    }
    initial_tables = {
        name: [row for row in rows if row["loaded_at"].year == 2017]
        for name, rows in tables.items()
    }
    full_dir = data_dir(**tables)
    job(spark, data_dir(**initial_tables), tmp_path)
    for _ in range(2):
        assert_matches_sql(job(spark, full_dir, tmp_path), job.__name__, full_dir)
