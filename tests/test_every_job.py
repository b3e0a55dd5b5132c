"""Test that every job handles empty tables and null-filled rows, and avoids Cartesian joins."""

import inspect
import re
from concurrent.futures import wait

import pytest

from tablewright.catalog import get_all_jobs
from tablewright.sources.tables import SCHEMAS
from tests.awkward import NON_NULLABLE_COLUMNS
from tests.support import executed_plans, read_rows, started_together, write_table


def requires_only_data_dir(job):
    required_params = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    return required_params == ["spark", "data_dir"]


JOBS = [
    pytest.param(job, id=name)
    for name, job in get_all_jobs().items()
    if requires_only_data_dir(job)
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def blank_dir(tiny_dir, tmp_path_factory):
    """Return a data directory with one row per table and every nullable column set to null."""
    data_dir = tmp_path_factory.mktemp("blank")
    for table, required_cols in NON_NULLABLE_COLUMNS.items():
        write_table(
            data_dir,
            table,
            [{name: read_rows(tiny_dir, table)[0][name] for name in required_cols}],
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def plans(spark):
    with executed_plans(spark) as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def on_degenerate_tables(spark, empty_dir, blank_dir, plans, request):
    with started_together(
        request, lambda job: (job(spark, empty_dir), job(spark, blank_dir))
    ) as futures:
        yield futures


def test_jobs_avoid_cartesian_joins_and_row_at_a_time_udfs(on_degenerate_tables, plans):
    wait(on_degenerate_tables.values())
    assert not [
        plan
        for plan in plans
        if re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    ]
