"""Check each job against hand-computed rows to catch rules that both the code and the reference SQL get wrong."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fleetmill.plans.catalog import JOBS
from tests.building import write_tables
from tests.comparing import assert_same_rows, rows_of
from tests.worked_cases import CASES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Collect the output rows of each selected job. Small jobs mostly wait, so they run concurrently."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp(job), **CASES[job].tables)
        for job in selected_jobs
    }

    def run_job(job: str) -> list[tuple]:
        return rows_of(JOBS[job](spark, data_dirs[job]))

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in selected_jobs}


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_rows(results, job):
    assert_same_rows(results[job].result(), CASES[job].expected)
