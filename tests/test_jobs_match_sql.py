"""Test each job against its reference SQL, where available, on sample, dirty and empty data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql,
    settings,
    get_reference_sql,
)
from viewtide.jobs import JOBS

parametrize_jobs_with_sql = pytest.mark.parametrize(
    "name", [name for name in JOBS if get_reference_sql(name)]
)
parametrize_jobs_without_sql = pytest.mark.parametrize(
    "name", [name for name in JOBS if not get_reference_sql(name)]
)


def run_jobs(request, spark, data_dir: str) -> dict[str, Future]:
    """Run jobs concurrently for the selected tests that use the requesting fixture."""
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def rough_results(request, spark, rough_dir):
    with settings(spark, LARGE_DATA_CONF):
        return run_jobs(request, spark, rough_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_jobs(request, spark, empty_dir)


@parametrize_jobs_with_sql
def test_matches_sql_on_sample_tables(sample_results, sample_dir, name):
    actual = sample_results[name].result()
    assert_same_rows(actual, run_sql(get_reference_sql(name), sample_dir))
    assert actual.num_rows > 0


@parametrize_jobs_with_sql
def test_matches_sql_on_dirty_tables_with_large_data_conf(
    rough_results, rough_dir, name
):
    actual = rough_results[name].result()
    assert_same_rows(actual, run_sql(get_reference_sql(name), rough_dir))
    assert actual.num_rows > 0


@parametrize_jobs_with_sql
def test_matches_sql_on_empty_tables(empty_results, empty_dir, name):
    assert_same_rows(
        empty_results[name].result(), run_sql(get_reference_sql(name), empty_dir)
    )


@parametrize_jobs_without_sql
def test_jobs_without_sql_run_on_dirty_and_empty_tables(
    rough_results, empty_results, name
):
    dirty_result = rough_results[name].result()
    empty_result = empty_results[name].result()
    assert dirty_result.num_rows > 0
    assert (empty_result.schema.names, empty_result.schema.types) == (
        dirty_result.schema.names,
        dirty_result.schema.types,
    )
    assert empty_result.num_rows == (1 if name == "approx_tracked_counts" else 0)
