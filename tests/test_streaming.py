"""Batch-by-batch tests for the streaming jobs, covering late data, duplicates and failures."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetmill.sources.store import TableStore
from fleetmill.streaming import facts, service, stops, workbooks
from tests.building import (
    make_arrow_table,
    make_event,
    inject_commit_failure,
    make_order,
    session_settings,
    make_sheet_xml,
    make_trip,
    make_workbook,
)
from tests.comparing import assert_same_rows

parse_datetime = datetime.fromisoformat


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes input rows, runs a stream from its checkpoint until caught up, and collects a table."""

    def write_and_run(start_query, table, **rows_by_feed):
        for name in ("haulage_records", "work_orders", "machine_events"):
            (tmp_path / "feeds" / name).mkdir(parents=True, exist_ok=True)
        for name, rows in rows_by_feed.items():
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / "feeds" / name / f"{uuid.uuid4()}.parquet",
            )
        start_query(
            tmp_path / "feeds", TableStore(spark, tmp_path / "out")
        ).awaitTermination()
        return TableStore(spark, tmp_path / "out").read(table).collect()

    return write_and_run


def test_monthly_fact_row_exists_only_while_it_has_tonnage(arrive):
    job = facts.start_clean_fact, facts.CLEAN_FACT
    assert (
        arrive(*job, work_orders=[make_order(1, "101", "PMM1", "1/1/2021", "3/1/2021")])
        == []
    )
    fact_rows = arrive(
        *job,
        haulage_records=[
            make_trip("101", "5/1/2021", "30.1"),
            make_trip("101", "6/1/2021", "10.2"),
        ],
    )
    assert_same_rows(
        fact_rows, [("101", 2021, 1, 40.3, 2, 1, 1, 0, 2.0, date(2021, 1, 1))]
    )
    assert arrive(*job, haulage_records=[make_trip("101", "7/1/2021", "-40.3")]) == []


@pytest.mark.parametrize(
    "after_writing", [False, True], ids=["before the commit", "after the commit"]
)
def test_failed_batch_is_applied_exactly_once(arrive, after_writing):
    job = stops.start_daily_stops, stops.DAILY_STOPS
    first_event = make_event(1, "101", "2021-01-05 10:00")
    with inject_commit_failure(after_writing), pytest.raises(StreamingQueryException):
        arrive(*job, machine_events=[first_event, first_event])
    assert_same_rows(arrive(*job), [("101", date(2021, 1, 5), 1, 0, 0)])
    late_event = make_event(
        2, "101", "2021-01-05 11:00", "PARADA_PROGRAMADA", received="2023-01-01"
    )
    assert_same_rows(
        arrive(*job, machine_events=[first_event, late_event]),
        [("101", date(2021, 1, 5), 1, 1, 1)],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            (stops.start_daily_stops, stops.DAILY_STOPS),
            ("101", date(2021, 1, 5), 3, 0, 1),
        ),
        (
            (stops.start_stop_bursts, stops.ALERTS),
            (
                "101",
                parse_datetime("2021-01-05 10:00"),
                parse_datetime("2021-01-05 11:00"),
                3,
            ),
        ),
    ],
    ids=["daily stops", "bursts"],
)
def test_new_event_arriving_months_late_is_counted_once(arrive, job, expected):
    first_event = make_event(1, "101", "2021-01-05 10:00")
    late_event = make_event(3, "101", "2021-01-05 10:30")
    arrive(
        *job,
        machine_events=[
            first_event,
            make_event(2, "101", "2021-01-05 11:00", received="2021-06-01"),
        ],
    )
    assert_same_rows(
        arrive(*job, machine_events=[first_event, late_event, late_event]), [expected]
    )


def test_late_stop_merges_two_alerts_across_month_boundary(arrive):
    job = stops.start_stop_bursts, stops.ALERTS
    times = [
        "2021-01-31 21:00",
        "2021-01-31 21:00",
        "2021-01-31 22:00",
        "2021-02-01 00:00",
        "2021-02-01 01:00",
        "2021-02-01 02:00",
    ]
    events = [
        make_event(event_id, "101", event_time)
        for event_id, event_time in enumerate(times)
    ]
    assert_same_rows(
        arrive(*job, machine_events=events[:5]),
        [("101", parse_datetime(times[0]), parse_datetime(times[2]), 3)],
    )
    assert len(arrive(*job, machine_events=events[4:])) == 2
    late_event = make_event(9, "101", "2021-01-31 23:00", received="2021-09-01")
    assert_same_rows(
        arrive(*job, machine_events=[late_event]),
        [("101", parse_datetime(times[0]), parse_datetime(times[5]), 7)],
    )


def test_corrected_order_retracts_service(arrive):
    job = service.start_tonnes_since_service, service.TONNES_SINCE_SERVICE
    trips = [
        make_trip("101", "1/1/2021", "1"),
        make_trip("101", "1/3/2021", "10"),
        make_trip("101", "1/5/2021", "100"),
    ]
    services = [
        make_order(1, "101", "PMM2", "1/2/2021"),
        make_order(2, "101", "PMM2", "1/5/2021"),
        make_order(3, "102", "PMM2", "1/5/2021"),
    ]
    assert_same_rows(
        arrive(*job, haulage_records=trips, work_orders=services),
        [("101", parse_datetime("2021-05-01"), 1, 100.0)],
    )

    reclassified = make_order(
        2, "101", "PMM1", "1/5/2021", loaded_at=parse_datetime("2023-01-01")
    )
    totals = arrive(
        *job,
        work_orders=[reclassified],
        haulage_records=[make_trip("102", "1/4/2021", "5")],
    )
    assert_same_rows(
        totals,
        [
            ("101", parse_datetime("2021-02-01"), 2, 110.0),
            ("102", parse_datetime("2021-05-01"), 0, 0.0),
        ],
    )

    reassigned = make_order(
        1, "103", "PMM2", "1/2/2021", loaded_at=parse_datetime("2023-01-01")
    )
    assert ("101", None, 3, 111.0) in arrive(
        *job, work_orders=[reassigned, services[1]]
    )


@pytest.fixture
def folders_read():
    """Record a (table name, directory count) entry for each read from a store."""
    reads, original_folders = [], TableStore.folders

    def spy_on_folders(store, name, parts=None):
        reads.append((name, len(original_folders(store, name, parts))))
        return original_folders(store, name, parts)

    with patch.object(TableStore, "folders", spy_on_folders), patch(
        "fleetmill.sources.store.MOST_FOLDERS_PER_PART", 3
    ):
        yield reads


def test_trip_batch_reads_bounded_number_of_directories(arrive, folders_read):
    job = service.start_tonnes_since_service, service.TONNES_SINCE_SERVICE
    for year in range(2015, 2020):
        trips = [make_trip("101", f"15/{month}/{year}", "1") for month in (2, 6, 10)]
        arrive(
            *job,
            haulage_records=trips,
            work_orders=[make_order(year * 10**5, "101", "PMM2", f"1/6/{year}")],
        )
    retraction = make_order(
        2019 * 10**5, "101", "PMM1", loaded_at=parse_datetime("2023-01-01")
    )
    assert arrive(*job, work_orders=[retraction]) == [
        ("101", parse_datetime("2018-06-01"), 5, 5.0)
    ]
    assert max(count for _, count in folders_read) == 1

    folders_read.clear()
    remaining_retractions = [
        {**retraction, "orden": year * 10**5} for year in range(2015, 2019)
    ]
    assert arrive(*job, work_orders=remaining_retractions) == [("101", None, 15, 15.0)]
    assert (service.TRIP_HISTORY.name, 0) in folders_read


def test_workbook_batch_reads_bounded_number_of_directories(
    spark, tmp_path, folders_read
):
    input_dir = tmp_path / "drop" / "usage"
    content = make_workbook({"A": make_sheet_xml(["Tractor", "Peso"], ["101", "30"])})
    input_dir.mkdir(parents=True)
    with session_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        for batch_no in range(5):
            (input_dir / f"{batch_no}.xlsx").write_bytes(content)
            (input_dir / f"empty {batch_no}.xlsx").touch()
            workbooks.start_workbook_ingest(
                input_dir.parent, TableStore(spark, tmp_path / "out")
            ).awaitTermination()

    assert folders_read == [(workbooks.RECORDS.name, 3)]
    store = TableStore(spark, tmp_path / "out")
    assert len(store.folders(workbooks.RECORDS.name)) == 2
    assert (
        store.read(workbooks.RECORDS).count()
        == store.read(workbooks.REJECTS).count()
        == 5
    )


def test_workbooks_and_rejects_are_recorded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "drop" / "usage"
    input_dir.mkdir(parents=True)
    content = make_workbook(
        {"A": make_sheet_xml(["Tractor", "Peso"], ["101", "30"]), "B": None}
    )
    for batch in (
        {"a.xlsx": content, "empty.xlsx": b""},
        {"also empty.xlsx": b""},
        {"b.xlsx": content},
        {},
    ):
        for name, file_bytes in batch.items():
            (input_dir / name).write_bytes(file_bytes)
        workbooks.start_workbook_ingest(
            input_dir.parent, TableStore(spark, tmp_path / "out")
        ).awaitTermination()

    store = TableStore(spark, tmp_path / "out")
    assert_same_rows(
        store.read(workbooks.RECORDS).select("file_name", "toneladas").collect(),
        [("a.xlsx", 30.0), ("b.xlsx", 30.0)],
    )
    rejects = store.read(workbooks.REJECTS).select("file_name", "sheet_no").collect()
    assert_same_rows(
        rejects,
        [("a.xlsx", 2), ("b.xlsx", 2), ("empty.xlsx", 0), ("also empty.xlsx", 0)],
    )


def test_small_workbooks_are_packed_into_few_tasks(spark, tmp_path):
    input_dir = tmp_path / "drop" / "usage"
    content = make_workbook({"A": make_sheet_xml(["Tractor", "Peso"], ["101", "30"])})
    input_dir.mkdir(parents=True)
    file_count = 40 * max(8, spark.sparkContext.defaultParallelism)
    for index in range(file_count):
        (input_dir / f"{index}.xlsx").write_bytes(content)
    query = workbooks.start_workbook_ingest(
        input_dir.parent, TableStore(spark, tmp_path / "out")
    )
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= file_count / 4
    assert (
        TableStore(spark, tmp_path / "out").read(workbooks.RECORDS).count()
        == file_count
    )
