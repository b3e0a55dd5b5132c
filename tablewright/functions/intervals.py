"""Two-sided confidence intervals from counts, means and standard deviations.

Each function returns a struct of ``estimate``, ``lower_bound`` and ``upper_bound``. Bounds are not clipped.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column
from tablewright.functions.distributions import student_critical_value
from tablewright.functions.numbers import safe_divide

DEFAULT_CONFIDENCE_LEVEL = 0.95


def mean_interval_z(
    mean: ColumnLike,
    sigma: float,
    n: ColumnLike,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> Column:
    """Return the z-interval for a mean with known standard deviation ``sigma``."""
    return _build_interval(
        as_column(mean),
        _z_critical_value(level) * safe_divide(F.lit(sigma), F.sqrt(as_column(n))),
    )


def mean_interval_t(
    mean: ColumnLike,
    std: ColumnLike,
    n: ColumnLike,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> Column:
    """Return the t-interval for a mean from the sample standard deviation; bounds are null when ``n`` is 1."""
    n = as_column(n)
    return _build_interval(
        as_column(mean),
        student_critical_value(n - 1, level) * safe_divide(std, F.sqrt(n)),
    )


def proportion_interval(
    successes: ColumnLike, n: ColumnLike, level: float = DEFAULT_CONFIDENCE_LEVEL
) -> Column:
    """Return the Wald interval for a proportion, in percent."""
    return _build_interval(
        100 * safe_divide(successes, n),
        100 * _z_critical_value(level) * F.sqrt(_proportion_variance(successes, n)),
    )


def proportion_difference_interval(
    successes_a: ColumnLike,
    n_a: ColumnLike,
    successes_b: ColumnLike,
    n_b: ColumnLike,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> Column:
    """Return the unpooled Wald interval for the difference in proportions (B minus A), in percentage points."""
    std_error = F.sqrt(
        _proportion_variance(successes_a, n_a) + _proportion_variance(successes_b, n_b)
    )
    return _build_interval(
        100 * (safe_divide(successes_b, n_b) - safe_divide(successes_a, n_a)),
        100 * _z_critical_value(level) * std_error,
    )


def _proportion_variance(successes: ColumnLike, n: ColumnLike) -> Column:
    proportion = safe_divide(successes, n)
    return safe_divide(proportion * (1 - proportion), n)


def _z_critical_value(level: float) -> float:
    return NormalDist().inv_cdf((1 + level) / 2)


def _build_interval(estimate: Column, margin: Column) -> Column:
    return F.struct(
        estimate.alias("estimate"),
        (estimate - margin).alias("lower_bound"),
        (estimate + margin).alias("upper_bound"),
    )
