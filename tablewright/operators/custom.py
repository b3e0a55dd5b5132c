"""Wrappers for user-defined Python functions (UDFs). Rows are transferred in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.functions.columns import ColumnLike, as_column


def make_scalar_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of one or more scalar values as an Arrow-optimized UDF.

    For a ``struct<...>`` return type, ``func`` returns a dictionary or a tuple.
    """
    scalar_udf = F.udf(func, return_type, useArrow=True)

    def apply_udf(*columns: ColumnLike) -> Column:
        return scalar_udf(*map(as_column, columns))

    return apply_udf


def make_pandas_udf(
    func: Callable[..., pd.Series], return_type: str
) -> Callable[..., Column]:
    """Like :func:`make_scalar_udf`, but ``func`` takes and returns pandas Series, which is many times faster."""

    @F.pandas_udf(return_type)
    def vectorized_udf(*batches: pd.Series) -> pd.Series:
        return func(*batches)

    def apply_udf(*columns: ColumnLike) -> Column:
        return vectorized_udf(*map(as_column, columns))

    return apply_udf


def make_array_udf(
    func: Callable[[str], Iterable[tuple]], row_schema: str
) -> Callable[[ColumnLike], Column]:
    """Wrap a function that maps one value to tuples as a UDF that returns an array of structs."""
    return make_scalar_udf(
        lambda value: [] if value is None else list(func(value)),
        f"array<struct<{row_schema}>>",
    )


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    func: Callable[[pd.DataFrame], Sequence],
    output_column: str,
    return_type: str,
) -> DataFrame:
    """Add ``output_column`` by applying ``func`` to each series' rows, sorted by ``order``.

    Each series is loaded into memory whole, so aggregate to one row per period first. The number of
    periods then bounds each task's memory use.
    """
    schema = StructType(
        [*df.schema, *StructType.fromDDL(f"`{output_column}` {return_type}")]
    )
    arrow_type = to_arrow_type(schema[output_column].dataType)

    def process_series(series: pa.Table) -> pa.Table:
        sorted_series = series.sort_by(order)
        values = func(sorted_series.to_pandas(date_as_object=False, use_threads=False))
        return sorted_series.append_column(
            output_column, pa.array(values, arrow_type, from_pandas=True)
        )

    return df.groupBy(*keys).applyInArrow(process_series, schema)
