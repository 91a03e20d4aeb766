"""Test that every job with reference SQL returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casetide.catalog import jobs, get_reference_sql
from casetide.operators.ordered import HOT_GROUP_ROWS_KEY
from tests.comparison import assert_matches_sql, connect

JOBS = jobs()


@pytest.fixture(scope="module")
def duck(awkward_dir):
    return connect(awkward_dir)


@pytest.fixture(scope="module")
def job_runs(request, spark, awkward_dir):
    """Return a completed future for each selected job. These small jobs mostly wait, so they run concurrently."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "job_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, awkward_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql_on_edge_case_data(job_runs, duck, name):
    assert (
        assert_matches_sql(job_runs[name].result(), duck, get_reference_sql(JOBS[name]))
        > 0
    )
