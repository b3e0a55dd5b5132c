"""Distributed matrix aggregations that compute the sufficient statistics for model fitting.

Tasks multiply Arrow batches with NumPy, and Spark sums the partial results. The size of the collected
result depends on the number of columns, never on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column


@dataclass(frozen=True)
class ColumnStats:
    """Row count and per-column minimum, maximum, mean and population standard deviation (0 for constant columns)."""

    n: int
    lowest: np.ndarray
    highest: np.ndarray
    mean: np.ndarray
    std: np.ndarray


@dataclass(frozen=True)
class Moments(ColumnStats):
    """Column statistics plus the scatter matrix (sums of centred cross-products)."""

    scatter: np.ndarray

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with 0 for any pair involving a constant column."""
        norms = replace_zero_divisors(np.sqrt(np.diag(self.scatter)))
        return self.scatter / np.outer(norms, norms)


def replace_zero_divisors(divisors: np.ndarray) -> np.ndarray:
    """Replace zeros with 1 to avoid division by zero."""
    return np.where(divisors == 0, 1.0, divisors)


def arrow_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def assemble_row_array(df: DataFrame, columns: Sequence[ColumnLike]) -> DataFrame:
    """Select the columns as a single ``array<double>`` column named ``row``."""
    return df.select(
        F.array(*map(as_column, columns)).cast("array<double>").alias("row")
    )


def sum_over_rows(
    df: DataFrame,
    columns: Sequence[ColumnLike],
    batch_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn(batch)`` over all rows, where each batch is a matrix of the columns with nulls as NaN."""
    return sum_over_batches(
        assemble_row_array(df, columns),
        lambda batch: batch_fn(arrow_to_matrix(batch["row"])),
        shape,
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn(batch)`` over the Arrow record batches of a DataFrame."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "place bigint, amount double")
    sums = (
        partial_sums_df.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    )
    result = np.zeros(math.prod(shape))
    result[sums["place"].to_numpy()] = sums["amount"].to_numpy()
    return result.reshape(shape)


def compute_column_stats(df: DataFrame, columns: Sequence[ColumnLike]) -> ColumnStats:
    """Compute summary statistics for any number of columns in one pass. The columns must have no missing values."""
    exploded_df = assemble_row_array(df, columns).select(
        F.posexplode("row").alias("place", "value")
    )
    agg_exprs = [
        agg_fn("value") for agg_fn in (F.count, F.min, F.max, F.avg, F.stddev_pop)
    ]
    stats = np.zeros((len(agg_exprs), len(columns)))
    for column_index, *values in exploded_df.groupBy("place").agg(*agg_exprs).collect():
        stats[:, column_index] = values
    counts, mins, maxs, mean, std = stats
    return ColumnStats(
        int(counts[0]), mins, maxs, np.clip(mean, mins, maxs), std * (mins < maxs)
    )


def compute_moments(df: DataFrame, columns: Sequence[ColumnLike]) -> Moments:
    """Compute the moments of columns with no missing values, centring first to avoid precision loss on large offsets."""
    stats = compute_column_stats(df, columns)
    mean = stats.mean

    def compute_scatter(batch: np.ndarray) -> np.ndarray:
        centred = batch - mean
        return centred.T @ centred

    return Moments(
        **vars(stats),
        scatter=sum_over_rows(df, columns, compute_scatter, (len(columns),) * 2),
    )
