"""Check that every job with a reference SQL statement returns exactly the same result as that statement."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest

from fleetmill.operators import joins
from fleetmill.plans.catalog import JOBS
from fleetmill.plans.sql import list_statement_names
from tests.building import session_settings
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]

# Run the edge-case dataset as if it were large: with many partitions and salted shuffle joins.
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    """Compare each selected job with its SQL on one dataset. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_jobs = [
        case["job"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(job: str) -> None:
        assert_matches_sql(JOBS[job](spark, data_dir), job, data_dir)

    simulate_scale = request.param == "awkward_dir"
    salt_patch = patch.object(
        joins, "ROWS_PER_SALT", 3 if simulate_scale else joins.ROWS_PER_SALT
    )
    with session_settings(
        spark, SHUFFLE_JOIN_CONF if simulate_scale else {}
    ), salt_patch, ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(compare_with_sql, job) for job in selected_jobs}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
