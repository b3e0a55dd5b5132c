"""Tail probabilities and quantiles as column expressions.

Most functions call Spark's bundled Commons Math library via ``try_reflect``, so evaluation stays in
the JVM. Null inputs return null. Spark does not allow ``try_reflect`` inside an aggregate function,
so select the result as a column before aggregating.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column
from tablewright.functions.numbers import safe_divide

MIN_P_VALUE = 1e-12

# Above this many degrees of freedom, the normal approximation to Student's t is more accurate than the beta function.
_NORMAL_APPROX_MIN_DF = 1e9
_BISECTION_ITERATIONS = 64

# Normal quantile coefficients from Wichura (1988), algorithm AS 241: (numerator, denominator), highest degree first.
_CENTRAL_COEFFS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_TAIL_COEFFS = (
    (
        0.0007745450142783414,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-09,
        0.0005475938084995345,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.0103343992922881e-07,
        2.7115555687434876e-05,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-07,
        1.8463183175100548e-05,
        0.0007868691311456133,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    result = F.try_reflect(
        java_class, F.lit(method), *[arg.cast("double") for arg in args]
    )
    return F.nanvl(result.cast("double"), F.lit(None))


def normal_cdf(z: ColumnLike) -> Column:
    """Return the standard normal CDF at ``z``."""
    return _call_special_function("Erf", "erfc", -as_column(z) / math.sqrt(2)) / 2


def normal_quantile(probability: ColumnLike) -> Column:
    """Return the standard normal quantile (inverse CDF). Uses only arithmetic, so it is cheap enough to run per row."""

    def evaluate_rational(polynomials: tuple, x: Column) -> Column:
        return safe_divide(
            *[
                reduce(lambda acc, coeff: acc * x + coeff, coeffs)
                for coeffs in polynomials
            ]
        )

    probability = as_column(probability)
    offset = probability - 0.5
    r = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    tail = F.when(r <= 5, evaluate_rational(_TAIL_COEFFS, r - 1.6)).otherwise(
        evaluate_rational(_FAR_TAIL_COEFFS, r - 5)
    )
    return (
        F.when(
            F.abs(offset) <= 0.425,
            offset * evaluate_rational(_CENTRAL_COEFFS, 0.180625 - offset * offset),
        )
        .when(probability.isin(0, 1), offset * math.inf)
        .otherwise(F.signum(offset) * tail)
    )


def student_cdf(t: ColumnLike, dof: ColumnLike) -> Column:
    """Return the CDF at ``t`` of Student's t-distribution with ``dof`` degrees of freedom."""
    t, dof = as_column(t), as_column(dof)
    tail = (
        _call_special_function(
            "Beta",
            "regularizedBeta",
            safe_divide(dof, dof + t * t),
            dof / 2,
            F.lit(0.5),
        )
        / 2
    )
    return (
        F.when(dof > _NORMAL_APPROX_MIN_DF, normal_cdf(t))
        .when(t < 0, tail)
        .otherwise(1 - tail)
    )


def student_critical_value(dof: ColumnLike, level: float) -> Column:
    """Return the two-sided critical t value for confidence level ``level``, or null if ``dof`` < 1."""
    dof = as_column(dof)
    max_critical_value = math.tan(math.pi * level / 2)

    def bisect(lower_bound: Column, step: Column) -> Column:
        midpoint = lower_bound + 2 * max_critical_value / F.pow(2.0, step)
        return F.when(
            student_cdf(-midpoint, dof) > (1 - level) / 2, midpoint
        ).otherwise(lower_bound)

    return F.when(
        dof >= 1,
        F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), F.lit(0.0), bisect
        ),
    )


def f_upper_tail(
    statistic: ColumnLike, dof_between: ColumnLike, dof_within: ColumnLike
) -> Column:
    """Return the upper-tail probability of the F-distribution at ``statistic``."""
    between = as_column(dof_between)
    within = as_column(dof_within)
    x = safe_divide(within, within + between * as_column(statistic))
    return _call_special_function("Beta", "regularizedBeta", x, within / 2, between / 2)


def chi2_upper_tail(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Return the upper-tail probability of the chi-square distribution with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", as_column(dof) / 2, as_column(statistic) / 2
    )


def zero_small_p_value(p_value: ColumnLike) -> Column:
    """Cap a p-value at 1 and report it as 0 below ``MIN_P_VALUE``, where the approximations are unreliable."""
    p_value = as_column(p_value)
    return F.when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)
