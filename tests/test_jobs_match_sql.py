"""Test that every deterministic job returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

from gallerypulse.catalog import JOBS
from gallerypulse.statements import has_statement, load_statement
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, cramped, samples):
    """Run the selected jobs concurrently and yield the data folder and futures by job name."""
    if request.param == "sample":
        session, folder = spark, str(samples / "sf0.001")
    else:
        session = cramped if request.param == "awkward" else spark
        folder = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["tables"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda job: job(session, folder).toArrow(), JOBS[name])
            for name in selected_jobs
        }
        yield folder, futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(tables, name):
    folder, futures = tables
    actual = futures[name].result()
    expected = run_sql(folder, load_statement(name))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
