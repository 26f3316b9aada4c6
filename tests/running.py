"""Helpers for running jobs in tests."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

# Spark config that makes the operators split series into slices even with only a few hundred rows.
SMALL_SLICE_CONF = {
    "spark.firstday.minSliceRows": "64",
    "spark.sql.shuffle.partitions": "16",
}


def submit_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit `run_job(job)` for each distinct `job` parameter of the selected tests that use the calling fixture.

    On small tables, Spark planning and scheduling dominate the runtime, so running jobs concurrently is much faster.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(run_job, job)
        for job in dict.fromkeys(
            item.callspec.params["job"] for item in dependent_tests
        )
    }
    pool.shutdown(cancel_futures=True)
