"""Test corpus jobs that have a reference SQL query against that query's result in DuckDB."""

import pytest

from tablewright import llm
from tablewright.catalog import load_reference_sql
from tests.support import assert_rows_equal, run_reference_sql


@pytest.mark.parametrize(
    "job",
    [job for name in llm.__all__ if load_reference_sql(job := getattr(llm, name))],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    expected_columns, expected_rows = run_reference_sql(
        load_reference_sql(job), sample_dir
    )
    result_df = job(spark, sample_dir)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)
