"""Test that every job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from saleday.definitions import definition, find_definition_files
from saleday.jobs import discover_batch_jobs
from tests.comparison import assert_matches_sql

JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if name in find_definition_files()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir("sf0.001"), "awkward": awkward_dir}

    def compare(name: str, tables: str) -> int:
        data_dir = data_dirs[tables]
        return assert_matches_sql(
            JOBS[name](spark, data_dir), definition(name), data_dir
        )

    selected = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name, tables):
    assert comparisons[name, tables].result() > 0
