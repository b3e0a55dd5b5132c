"""Exact and approximate quantiles for groups of any size.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. This module
instead derives exact quantiles from a distributed ranking of value counts, interpolating linearly
at position ``p * (n - 1)`` of the sorted values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column
from tablewright.functions.numbers import finite_or_null, or_zero
from tablewright.operators.joins import join_lookup
from tablewright.operators.ranking import ranked_values

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Unpivot numeric ``columns`` to one row per finite ``value``, with the source column's name in ``name``."""
    structs = [
        F.struct(
            F.lit(column).alias(name), as_column(column).cast("double").alias("value")
        )
        for column in columns
    ]
    return df.select(*id_columns, F.inline(F.array(*structs))).filter(
        F.abs("value") < math.inf
    )


def quantile_of_ranked(probability: float | Column) -> Column:
    """Return an aggregate expression that computes a group's exact quantile from ``ranked_values`` output."""
    position = (F.col("total_n") - 1) * probability
    lower = F.min(F.when(F.col("running_n") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("running_n") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantiles(
    df: DataFrame,
    value: ColumnLike,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles, with one row per group and one column per named probability.

    Non-finite values are ignored. ``weight`` names an optional column of frequency weights (row counts).
    """
    quantiles = [
        quantile_of_ranked(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        ranked_values(df, finite_or_null(value), by, weight)
        .groupBy(*by)
        .agg(*quantiles)
    )


def exact_percentiles(
    df: DataFrame, value: ColumnLike, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``quantile`` per group and ``percent`` in long format, which suits many quantiles at once."""

    def is_in_rank_range(percent: Column) -> Column:
        position = (F.col("total_n") - 1) * (percent / 100)
        return (position > F.col("running_n") - F.col("n") - 1) & (
            position < F.col("running_n")
        )

    matching_percents = F.explode(F.filter(F.lit(list(percents)), is_in_rank_range))
    bracketing_values = ranked_values(df, finite_or_null(value), by).withColumn(
        "percent", matching_percents
    )
    return bracketing_values.groupBy(*by, "percent").agg(
        quantile_of_ranked(F.col("percent") / 100).alias("quantile")
    )


def approximate_percentiles(
    df: DataFrame,
    value: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return ``n`` and an approximate ``quantile`` per group and ``percent``, using a one-pass mergeable sketch.

    The rank error of each quantile is at most ``rank_error * n``.
    """
    sketch = F.percentile_approx(
        value, [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    groups = df.groupBy(*by).agg(F.count(value).alias("n"), sketch.alias("quantile"))
    pairs = F.arrays_zip(F.lit(list(percents)).alias("percent"), "quantile")
    return groups.select(*by, "n", F.inline(pairs))


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values, or None for a column that has none."""
    medians = exact_quantiles(
        unpivot_numeric(df, columns), "value", {"median": 0.5}, ["feature"]
    )
    return {**dict.fromkeys(columns), **dict(medians.collect())}


def box_stats(df: DataFrame, value: ColumnLike, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: ``n``, ``mean``, quartiles, whiskers and ``n_outliers``.

    The whiskers extend to the most extreme values within 1.5 interquartile ranges of the quartiles.
    """
    ranked = ranked_values(df, finite_or_null(value), by)
    quartiles = ranked.groupBy(*by).agg(
        *[quantile_of_ranked(p).alias(name) for name, p in QUARTILES.items()]
    )
    join_key = F.struct(*by).alias("_box")
    values = join_lookup(
        ranked.select(join_key, *by, "value", "n"),
        quartiles.select(join_key, *QUARTILES),
        ["_box"],
    )

    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return values.groupBy(*by).agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
        or_zero(F.sum(F.when(~is_inlier, F.col("n")))).alias("n_outliers"),
    )
