"""Tests that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tiffinhouse.catalog import JOBS
from tiffinhouse.crosscheck import load_statement, find_sql_files

JOBS_WITH_SQL = [name for name in JOBS if name in find_sql_files()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]

# Surrogate keys are arbitrary, and JSON text is compared as parsed values in the staging tests.
IMPLEMENTATION_DEFINED_COLUMNS = {"id", "first_id", "object_value"}


@pytest.fixture(scope="module")
def folders(data_dir, dirty_dir, empty_dir):
    return {"sample": str(data_dir / "sf0.001"), "dirty": dirty_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since one small job leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]

    def run_job(job: str, data: str):
        return JOBS[job](spark, folders[data]).toArrow()

    executor = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["data"]): executor.submit(run_job, **case) for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "dirty", "empty"])
def test_job_matches_reference_sql(results, folders, job, data):
    actual = results[job, data].result()
    expected = run_sql(folders[data], load_statement(job))
    assert (
        set(actual.column_names) - set(expected.column_names)
        <= IMPLEMENTATION_DEFINED_COLUMNS
    )
    assert_same_rows(actual, expected)
    assert data != "dirty" or len(expected) > 0


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["dirty", "empty"])
def test_job_without_sql_handles_dirty_and_empty_input(results, job, data):
    expect_rows = data == "dirty" or job == "verify_warehouse"
    assert (len(results[job, data].result()) > 0) == expect_rows
