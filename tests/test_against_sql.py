"""Check that each job with a reference SQL query returns the same result as that query."""

import os
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from prorrata.plans.catalog import JOBS
from prorrata.sqlspec import statement_files
from tests.compare import assert_matches_sql

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each spends most of its time waiting."""

    def compare(name: str, data_dir: str) -> int:
        return assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)

    selected_params = [
        x.callspec.params
        for x in request.session.items
        if "comparisons" in x.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (name, data_fixture): pool.submit(
            compare, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in map(itemgetter("name", "books"), selected_params)
        if data_fixture == "awkward_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in statement_files()])
@pytest.mark.parametrize("books", ["awkward_dir", "small_dir"])
def test_job_matches_reference_sql(request, comparisons, name, books):
    request.getfixturevalue(books)
    row_count = comparisons[name, books].result()
    assert (
        row_count > 0 or books == "small_dir"
    ), "the awkward books must give every job work"
