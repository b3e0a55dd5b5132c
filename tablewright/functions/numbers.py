"""Numeric expressions that treat NaN and infinity as missing and never raise on division by zero."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, all_of, as_column

DEFAULT_SEED = 42


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def all_finite(columns: Sequence[str]) -> Column:
    """Check whether all the given columns are finite."""
    return all_of(is_finite(name) for name in columns)


def finite_or_null(value: ColumnLike) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def or_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


def round_half_even(value: Column, scale: int = 2) -> Column:
    """Apply banker's rounding, first removing floating-point noise so that exact ties are detected."""
    return F.bround(F.round(value, scale + 7), scale)


def is_non_constant(value: ColumnLike) -> Column:
    """Aggregate function: check whether a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(as_column(value)) < F.max(as_column(value))


def clamped_mean(value: ColumnLike) -> Column:
    """Aggregate function: return the mean, clamped to [min, max] so a constant's mean has no rounding error."""
    value = as_column(value)
    return F.greatest(F.least(F.avg(value), F.max(value)), F.min(value))


def money_sum(amount: ColumnLike, times: ColumnLike | None = None) -> Column:
    """Aggregate function: sum the finite amounts, each optionally multiplied by ``times``; 0 if there are none.

    Whole cents are summed separately from fractional cents. Their sum is exact, so row order cannot
    change a rounded result or break a tie between equal totals.
    """
    value = finite_or_null(amount)
    quantity = F.lit(1) if times is None else as_column(times)
    cents = F.rint(value * 100)
    return or_zero(
        F.sum(cents * quantity) / 100 + F.sum((value - cents / 100) * quantity)
    )


def range_midpoint(low: ColumnLike, high: ColumnLike) -> Column:
    """Return the midpoint of a range, falling back to its only non-null bound; null if both are null."""
    low = as_column(low).cast("double")
    high = as_column(high).cast("double")
    return F.coalesce((low + high) / 2, low, high)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def grid_index(value: ColumnLike, width: float | Column) -> Column:
    """Return the grid cell index, ``floor(value / width)``, as a double to avoid overflow."""
    quotient = as_column(value) / width
    rounded = F.rint(quotient)
    return rounded + F.when(rounded > quotient, -1.0).otherwise(0.0)


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x``, given its coefficients with the constant term first."""
    result = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result


def bin_labeled(value: ColumnLike, edges: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if it is out of range."""
    value = as_column(value)
    bins = zip(pairwise(edges), labels, strict=True)
    return F.coalesce(
        *[F.when((value > low) & (value <= high), label) for (low, high), label in bins]
    )


def bin_ordinal(
    value: ColumnLike, edges: Sequence[float], open_ended: bool = False
) -> Column:
    """Return the 1-based index of the ``(low, high]`` bin containing the value, or 0 if no bin matches.

    If ``open_ended`` is set, values above the last edge go into an additional bin.
    """
    edges = [*edges, math.inf] if open_ended else edges
    return or_zero(bin_labeled(value, edges, range(1, len(edges))))


def deterministic_uniform(
    key: ColumnLike, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform pseudorandom value in [0, 1) that depends only on the key, salt and seed.

    The result is stable across partitioning, row order and task retries. Different salts produce
    independent values.
    """
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), as_column(key))
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
