"""Normality tests that scale to any number of groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike
from tablewright.functions.distributions import (
    normal_cdf,
    normal_quantile,
    zero_small_p_value,
)
from tablewright.functions.numbers import (
    clamp,
    finite_or_null,
    or_zero,
    polynomial,
    safe_divide,
    is_non_constant,
)
from tablewright.operators.ranking import explode_ranked_values, ranked_values

SHAPIRO_MAX_SAMPLES = 5000
DAGOSTINO_MIN_SAMPLES = 8

# Polynomial coefficients from Royston (1992), constant term first. The first two, in 1 / sqrt(n), adjust the
# weights of the extreme order statistics. The others normalise W: in n for n <= 11, and in ln(n) otherwise.
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_LAST_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_SIGMA_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_SIGMA_COEFFS = (-0.4803, -0.082676, 0.0030302)


def shapiro_wilk(df: DataFrame, value: ColumnLike, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Shapiro-Wilk ``w_statistic`` and ``p_value`` over all ``n`` finite values of each group.

    Both are null if the group is constant or has fewer than three values. The p-value is also null
    above 5,000 values, where its approximation is not valid.
    """
    position = F.col("place")
    group_size = F.col("total_n")
    score = F.col("score")
    x = F.col("value")
    ordered = explode_ranked_values(
        ranked_values(df, finite_or_null(value), by), "place"
    )
    plotting_positions = ordered.withColumn(
        "score", (position - 0.375) / (group_size + 0.25)
    )
    normal_scores = plotting_positions.withColumn("score", normal_quantile("score"))

    depth = F.least(position, group_size + 1 - position)
    is_extreme = depth == 1
    is_second_extreme = (depth == 2) & (group_size > 5)
    sums = normal_scores.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.when(
            is_non_constant(x) & (F.count("*") >= 3), F.var_pop(x) * F.count("*")
        ).alias("squares"),
        F.sqrt(F.sum(score * score)).alias("score_norm"),
        F.max(F.when(is_extreme, score)).alias("score_1"),
        F.max(F.when(is_second_extreme, score)).alias("score_2"),
        F.sum(F.when(is_extreme, F.signum(score) * x)).alias("range_1"),
        or_zero(F.sum(F.when(is_second_extreme, F.signum(score) * x))).alias("range_2"),
        F.sum(F.when(~is_extreme & ~is_second_extreme, score * score)).alias(
            "inner_squares"
        ),
        F.sum(F.when(~is_extreme & ~is_second_extreme, score * x)).alias(
            "inner_products"
        ),
    )
    result = sums.select(*by, "n", _shapiro_statistic().alias("w_statistic"))
    return result.withColumn("p_value", _shapiro_p_value()).withColumn(
        "p_value", zero_small_p_value("p_value")
    )


def dagostino_k2(df: DataFrame, value: ColumnLike, by: Sequence[str] = ()) -> DataFrame:
    """Run the D'Agostino-Pearson K-squared test per group, with population skewness and kurtosis (3 if normal)."""
    value = finite_or_null(value)
    moments = (
        df.filter(value.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.when(is_non_constant(value), F.skewness(value)).alias("skewness"),
            F.when(is_non_constant(value), F.kurtosis(value) + 3).alias("kurtosis"),
        )
    )
    n = F.col("n").cast("double")
    k2 = _skewness_z(F.col("skewness"), n) ** 2 + _kurtosis_z(F.col("kurtosis"), n) ** 2
    result = moments.withColumn("k2_statistic", F.when(n >= DAGOSTINO_MIN_SAMPLES, k2))
    return result.withColumn(
        "p_value", zero_small_p_value(F.exp(-F.col("k2_statistic") / 2))
    )


def _shapiro_statistic() -> Column:
    """Compute W from a group's sums, adjusting the extreme weights and rescaling the inner ones for unit norm."""
    n = F.col("n")
    inv_sqrt_n = F.pow(n, -0.5)
    weight_1 = F.when(n == 3, math.sqrt(0.5)).otherwise(
        safe_divide("score_1", "score_norm")
        + polynomial(inv_sqrt_n, _LAST_WEIGHT_COEFFS)
    )
    weight_2 = or_zero(
        safe_divide("score_2", "score_norm")
        + polynomial(inv_sqrt_n, _SECOND_LAST_WEIGHT_COEFFS)
    )
    inner_sum = or_zero(
        F.col("inner_products")
        * F.sqrt(safe_divide(1 - 2 * weight_1**2 - 2 * weight_2**2, "inner_squares"))
    )
    return clamp(
        safe_divide(
            (weight_1 * F.col("range_1") + weight_2 * F.col("range_2") + inner_sum)
            ** 2,
            "squares",
        ),
        0.0,
        1.0,
    )


def _shapiro_p_value() -> Column:
    n, w = F.col("n"), F.col("w_statistic")
    transformed_w = -F.log(polynomial(n, _SMALL_N_GAMMA_COEFFS) - F.log1p(-w))
    small_n_z = (transformed_w - polynomial(n, _SMALL_N_MEAN_COEFFS)) / F.exp(
        polynomial(n, _SMALL_N_LOG_SIGMA_COEFFS)
    )
    large_n_z = (F.log1p(-w) - polynomial(F.log(n), _LARGE_N_MEAN_COEFFS)) / F.exp(
        polynomial(F.log(n), _LARGE_N_LOG_SIGMA_COEFFS)
    )
    return (
        F.when(n > SHAPIRO_MAX_SAMPLES, None)
        .when(w == 1, 1.0)
        .when(n == 3, 6 / math.pi * (F.asin(F.sqrt(w)) - math.pi / 3))
        .otherwise(normal_cdf(-F.when(n <= 11, small_n_z).otherwise(large_n_z)))
    )


def _skewness_z(skewness: Column, n: Column) -> Column:
    """Convert skewness to a z-score using the transform of D'Agostino (1970)."""
    standardised = skewness * F.sqrt(safe_divide((n + 1) * (n + 3), 6 * (n - 2)))
    beta2 = safe_divide(
        3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3),
        (n - 2) * (n + 5) * (n + 7) * (n + 9),
    )
    w_squared = F.sqrt(2 * beta2 - 2) - 1
    return safe_divide(
        F.asinh(standardised * F.sqrt((w_squared - 1) / 2)),
        F.sqrt(F.log(w_squared) / 2),
    )


def _kurtosis_z(kurtosis: Column, n: Column) -> Column:
    """Convert kurtosis to a z-score using the transform of Anscombe and Glynn (1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = safe_divide(kurtosis - 3 * (n - 1) / (n + 1), F.sqrt(variance))
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * F.sqrt(safe_divide(6 * (n + 3) * (n + 5), n * (n - 2) * (n - 3)))
    )
    scaled_inverse = safe_divide(F.lit(2), sqrt_beta1)
    dof = 6 + 4 * scaled_inverse * (scaled_inverse + F.hypot(scaled_inverse, F.lit(1)))
    cube_root = F.cbrt(
        safe_divide(
            1 - 2 / dof, 1 + standardised * F.sqrt(safe_divide(F.lit(2), dof - 4))
        )
    )
    return (1 - 2 / (9 * dof) - cube_root) * F.sqrt(4.5 * dof)
