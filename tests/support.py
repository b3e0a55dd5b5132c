"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import Job
from tablewright.operators.joins import BROADCAST_THRESHOLD_KEY
from tablewright.runtime import create_local_df
from tablewright.sources.tables import SCHEMAS

# Force small tables through the large-data code paths: many partitions, small Arrow batches and no broadcast joins.
LARGE_DATA_SETTINGS = {
    BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def write_table(data_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append rows to a table as one Parquet file and return the data directory. Omitted columns are null."""
    fields = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def make_points_df(
    spark: SparkSession, points: Iterable[Sequence[float]]
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of points with a zero-based ``id``, and the names of its coordinate columns."""
    rows = [
        (point_id, *point)
        for point_id, point in enumerate(np.asarray(points, dtype=float).tolist())
    ]
    coord_cols = [f"x{axis}" for axis in range(len(rows[0]) - 1)]
    return (
        create_local_df(
            spark,
            rows,
            ", ".join(["id int", *[f"{name} double" for name in coord_cols]]),
        ),
        coord_cols,
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read a table into pandas, replacing null and non-finite numbers with NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return pdf.assign(
        **{
            name: pdf[name].where(np.isfinite(pdf[name]))
            for name in pdf.select_dtypes("float")
        }
    )


def local(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Collect a DataFrame to pandas, optionally indexed and sorted by ``index_cols``."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def run_reference_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two collections contain the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} against {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def uses_fitted_job(job: Job) -> Callable:
    """Mark a test as slow and parametrize it with the job whose result the ``fitted`` fixture provides."""
    return pytest.mark.parametrize(
        "job", [pytest.param(job, id=job.__name__, marks=pytest.mark.slow)]
    )


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable[[Job], object]
) -> Iterator[dict[Job, Future]]:
    """Call ``run`` concurrently on the ``job`` of each selected test in the module that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running a few at once takes little longer than running one.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_items = [
        item
        for item in module_items
        if request.fixturename in item.fixturenames and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            job: pool.submit(run, job)
            for job in dict.fromkeys(
                item.callspec.params["job"] for item in selected_items
            )
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Set Spark session config values and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def executed_plans(
    spark: SparkSession, describe: Callable | None = None
) -> Iterator[list]:
    """Capture the physical plan, as text by default, of every DataFrame that is collected, checkpointed or written."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: object, **kwargs: object) -> object:
            result = action(df, *args, **kwargs)
            plan = df._jdf.queryExecution().executedPlan()
            plans.append(
                describe(plan)
                if describe
                else plan.toString().partition("== Initial Plan ==")[0]
            )
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "toArrow", "checkpoint"):
            patch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        yield plans


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float | int) else str(value)
        for value in row
    ]
