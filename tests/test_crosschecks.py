"""Check that every job with cross-check SQL matches the DuckDB result for that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.crosscheck import get_crosscheck_sql
from starmart.jobs import discover_jobs
from tests.support import assert_tables_equal, expected_table

JOBS = {name: job for name, job in discover_jobs().items() if get_crosscheck_sql(job)}

# Fixture names for each case's Spark session and source directory.
CASES = {
    "sample": ("spark", "small_dir"),
    "odd": ("strained", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Submit all selected jobs to a thread pool up front, since no single job saturates the machine."""

    def run_job(job, session, source_dir):
        return job(session, source_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (params["name"], params["case"]): pool.submit(
            run_job,
            JOBS[params["name"]],
            *map(request.getfixturevalue, CASES[params["case"]])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("case", CASES)
def test_job_matches_crosscheck_sql(request, results, case, name):
    expected = expected_table(
        request.getfixturevalue(CASES[case][1]), get_crosscheck_sql(JOBS[name])
    )
    assert_tables_equal(results[name, case].result(), expected)
