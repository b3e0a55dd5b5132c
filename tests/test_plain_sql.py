"""Compare each job that has a reference SQL query against that query's result in DuckDB."""

import pytest

from tablewright.catalog import get_all_jobs, load_reference_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    run_reference_sql,
    started_together,
)

JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in get_all_jobs().items()
    if load_reference_sql(job)
]


def collect_job_result(job, spark, data_dir):
    result_df = job(spark, data_dir)
    return result_df.columns, result_df.collect()


def assert_matches_sql(job, data_dir, columns, rows):
    expected_columns, expected_rows = run_reference_sql(
        load_reference_sql(job), data_dir
    )
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir, request):
    with started_together(
        request, lambda job: collect_job_result(job, spark, sample_dir)
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir, request):
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    with started_together(
        request, lambda job: collect_job_result(job, large_data_session, awkward_dir)
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(on_sample, sample_dir, job):
    assert_matches_sql(job, sample_dir, *on_sample[job].result())


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_multi_partition_edge_case_data(
    on_awkward, awkward_dir, job
):
    assert_matches_sql(job, awkward_dir, *on_awkward[job].result())
