"""The session and the data folders that the tests share."""

from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, wait
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import Job
from tablewright.runtime import start_session
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, settings, started_together


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local session in a time zone with daylight saving, which no result may depend on. A task may fail once."""
    session = start_session(
        "local[*,2]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Run a test under the settings that make small tables take the paths of large ones."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """The smallest sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with enough rows to learn from."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest tables with nulls, non-finite numbers, odd texts and one row copied many times."""
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["tiny", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Each test that takes this runs on the smallest tables, and on the awkward ones as if they were large."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def fitting(
    spark: SparkSession,
    sample_dir: str,
    request: pytest.FixtureRequest,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[Job, Future]]:
    """A module's model jobs, running side by side on the sample tables."""
    folder = tmp_path_factory.mktemp("fitted")

    def run(job: Job) -> tuple[DataFrame, str]:
        out_dir = str(folder / job.__name__)
        options = (
            {"out_dir": out_dir}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return job(spark, sample_dir, **options), out_dir

    with started_together(request, run) as outcomes:
        yield outcomes


@pytest.fixture
def fitted(fitting: dict[Job, Future], job: Job) -> tuple[DataFrame, str]:
    """The result and output folder of a test's job. It waits for all, so none runs on into other tests."""
    wait(fitting.values())
    return fitting[job].result()
