"""Significance tests between groups. Pass ``by`` to test any number of segments in one job.

``alternative`` is ``two-sided``, ``less`` or ``greater``, and describes the first arm relative to
the second. Statistics that are undefined for the data are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column, holds, named
from tablewright.functions.distributions import (
    chi2_upper_tail,
    f_upper_tail,
    normal_cdf,
    zero_small_p_value,
    student_cdf,
)
from tablewright.functions.numbers import finite_or_null, safe_divide, is_non_constant
from tablewright.operators.joins import join_lookup
from tablewright.operators.ranking import ranked_values
from tablewright.runtime import checkpoint

ARMS = ("A", "B")
ALPHA = 0.05


def p_value(
    statistic: ColumnLike, alternative: str = "two-sided", df: ColumnLike | None = None
) -> Column:
    """Return the p-value of a z statistic, or of a t statistic if degrees of freedom ``df`` are given."""
    statistic = as_column(statistic)
    tails = {
        "less": (statistic, 1),
        "greater": (-statistic, 1),
        "two-sided": (-F.abs(statistic), 2),
    }
    if alternative not in tails:
        raise ValueError(
            f"Unknown alternative {alternative!r}; use one of {sorted(tails)}."
        )
    bound, n_tails = tails[alternative]
    return zero_small_p_value(
        n_tails * (normal_cdf(bound) if df is None else student_cdf(bound, df))
    )


def is_significant(p: ColumnLike, alpha: float = ALPHA) -> Column:
    """Return whether a p-value is below the significance level; false if it is null."""
    return holds(as_column(p) < alpha)


def aggregate_by_arm(
    df: DataFrame,
    arm: str,
    metrics: Mapping[str, Column],
    by: Sequence[str] = (),
    arms: Sequence = ARMS,
) -> DataFrame:
    """Aggregate by arm and pivot to ``<metric>_a`` and ``<metric>_b``, one row per segment with both arms."""
    per_arm = df.filter(F.col(arm).isin(*arms)).groupBy(*by, arm).agg(*named(metrics))
    pivot_exprs = {
        f"{name}_{suffix}": F.max(F.when(F.col(arm) == label, F.col(name)))
        for name in metrics
        for suffix, label in zip("ab", arms, strict=True)
    }
    pivoted = per_arm.groupBy(*by).agg(F.count("*").alias("_arms"), *named(pivot_exprs))
    return pivoted.filter(F.col("_arms") == 2).drop("_arms")


def two_proportion_z(
    successes_a: ColumnLike, n_a: ColumnLike, successes_b: ColumnLike, n_b: ColumnLike
) -> Column:
    """Return the z statistic for the first proportion minus the second, using pooled variance."""
    successes_a, n_a, successes_b, n_b = map(
        as_column, (successes_a, n_a, successes_b, n_b)
    )
    pooled = safe_divide(successes_a + successes_b, n_a + n_b)
    variance = safe_divide(
        pooled * (1 - pooled) * (n_a + n_b), n_a.cast("double") * n_b
    )
    return safe_divide(
        safe_divide(successes_a, n_a) - safe_divide(successes_b, n_b), F.sqrt(variance)
    )


def ztest_one_proportion(
    df: DataFrame,
    success: Column,
    expected: float,
    by: Sequence[str] = (),
    alternative: str = "two-sided",
) -> DataFrame:
    """Run a z-test of the success rate (``share``) against ``expected``, using the sample proportion's variance."""
    proportions = df.groupBy(*by).agg(
        F.count(success).alias("n"), F.avg(success.cast("int")).alias("share")
    )
    p_hat = F.col("share")
    result = proportions.withColumn(
        "statistic",
        safe_divide(p_hat - expected, F.sqrt(safe_divide(p_hat * (1 - p_hat), "n"))),
    )
    return result.withColumn("p_value", p_value("statistic", alternative))


def ttest_independent(
    df: DataFrame,
    value: ColumnLike,
    arm: str,
    by: Sequence[str] = (),
    arms: Sequence = ARMS,
    alternative: str = "two-sided",
    difference: float = 0.0,
) -> DataFrame:
    """Run a pooled-variance Student's t-test of the null hypothesis that two means differ by ``difference``.

    For the large-sample z-test, call :func:`p_value` on the same ``statistic`` without ``df``.
    """
    value = finite_or_null(value)
    sum_of_squares = F.when(
        is_non_constant(value), F.var_pop(value) * F.count(value)
    ).otherwise(0.0)
    metrics = {"n": F.count(value), "mean": F.avg(value), "squares": sum_of_squares}
    arm_stats = aggregate_by_arm(df.filter(value.isNotNull()), arm, metrics, by, arms)
    n_a, n_b = F.col("n_a"), F.col("n_b")
    variance = safe_divide(F.col("squares_a") + F.col("squares_b"), "df") * (
        1 / n_a + 1 / n_b
    )
    return (
        arm_stats.withColumn("df", n_a + n_b - 2)
        .withColumn(
            "statistic",
            safe_divide(
                F.col("mean_a") - F.col("mean_b") - difference, F.sqrt(variance)
            ),
        )
        .withColumn("p_value", p_value("statistic", alternative, "df"))
        .drop("squares_a", "squares_b")
    )


def mann_whitney(
    df: DataFrame,
    value: ColumnLike,
    arm: str,
    by: Sequence[str] = (),
    arms: Sequence = ARMS,
    alternative: str = "two-sided",
) -> DataFrame:
    """Run the Mann-Whitney U test, using the normal approximation with tie and continuity corrections."""
    first_arm_count = F.count_if(F.col(arm) == arms[0])
    ranked = ranked_values(
        df.filter(F.col(arm).isin(*arms)),
        finite_or_null(value),
        by,
        in_a=first_arm_count,
    )
    tie_count = F.col("n").cast("double")
    rank_stats = ranked.groupBy(*by).agg(
        F.sum("in_a").alias("n_a"),
        F.sum(F.col("n") - F.col("in_a")).alias("n_b"),
        F.sum(F.col("in_a") * F.col("midrank")).alias("_rank_sum"),
        F.when(F.count("*") > 1, F.sum(tie_count**3 - tie_count)).alias("_ties"),
    )
    n_a = F.col("n_a").cast("double")
    n_b = F.col("n_b").cast("double")
    n = n_a + n_b
    u = F.col("_rank_sum") - n_a * (n_a + 1) / 2
    centered_u = u - n_a * n_b / 2
    sigma = F.sqrt(n_a * n_b / 12 * (n + 1 - safe_divide("_ties", n * (n - 1))))
    continuity_corrections = {"less": 0.5, "greater": -0.5}
    z = safe_divide(
        centered_u + continuity_corrections.get(alternative, -F.signum(centered_u) / 2),
        sigma,
    )
    valid_segments = rank_stats.filter((n_a > 0) & (n_b > 0))
    return valid_segments.select(
        *by,
        "n_a",
        "n_b",
        u.alias("u_statistic"),
        p_value(z, alternative).alias("p_value"),
    )


def anova_oneway(
    df: DataFrame, value: ColumnLike, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a one-way ANOVA, returning the row count ``n``, group count ``k``, F ``statistic`` and p-value."""
    value = finite_or_null(value)
    sum_of_squares = F.when(
        is_non_constant(value), F.var_pop(value) * F.count(value)
    ).otherwise(0.0)
    group_stats = _groups_with_grand_mean(df, value, group, by, squares=sum_of_squares)
    n, k = F.sum("rows"), F.count("*")
    ss_between = F.sum(
        F.col("rows") * (F.col("total") / F.col("rows") - F.col("grand_mean")) ** 2
    )
    statistic = safe_divide(
        safe_divide(ss_between, k - 1), safe_divide(F.sum("squares"), n - k)
    )
    result = group_stats.groupBy(*by).agg(
        n.alias("n"), k.alias("k"), statistic.alias("statistic")
    )
    upper_tail = f_upper_tail("statistic", F.col("k") - 1, F.col("n") - F.col("k"))
    return result.withColumn("p_value", zero_small_p_value(upper_tail))


def chi2_of_sums(
    df: DataFrame, value: ColumnLike, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a chi-square test of a non-negative value's group sums against sums proportional to group size."""
    value = finite_or_null(value)
    group_stats = _groups_with_grand_mean(df, value, group, by, lowest=F.min(value))
    expected = F.col("rows") * F.col("grand_mean")
    is_defined = (F.count("*") > 1) & (F.min("lowest") >= 0)
    statistic = F.when(
        is_defined, F.sum(safe_divide((F.col("total") - expected) ** 2, expected))
    )
    result = group_stats.groupBy(*by).agg(
        F.sum("rows").alias("n"), F.count("*").alias("k"), statistic.alias("statistic")
    )
    return result.withColumn(
        "p_value", zero_small_p_value(chi2_upper_tail("statistic", F.col("k") - 1))
    )


def _groups_with_grand_mean(
    df: DataFrame,
    value: Column,
    group: str,
    by: Sequence[str],
    **extra_aggregates: Column,
) -> DataFrame:
    aggregates = {"rows": F.count(value), "total": F.sum(value), **extra_aggregates}
    group_stats = (
        df.filter(value.isNotNull()).groupBy(*by, group).agg(*named(aggregates))
    )
    group_stats = checkpoint(
        group_stats.withColumn("_segment", F.struct(*by) if by else F.lit(0))
    )
    grand_means = group_stats.groupBy("_segment").agg(
        (F.sum("total") / F.sum("rows")).alias("grand_mean")
    )
    return join_lookup(group_stats, grand_means, ["_segment"])
