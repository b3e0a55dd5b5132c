"""Null imputation, outlier and duplicate detection, and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablewright.functions.columns import (
    ColumnLike,
    all_of,
    as_column,
    columns_of_type,
    holds,
    named,
)
from tablewright.functions.numbers import all_finite, finite_or_null, is_non_constant
from tablewright.operators.joins import join_lookup
from tablewright.operators.quantiles import (
    IQR_MULTIPLIER,
    QUARTILES,
    column_medians,
    exact_quantiles,
    unpivot_numeric,
)
from tablewright.operators.ranking import with_row_number
from tablewright.runtime import checkpoint


class OutlierBounds(NamedTuple):
    """The inclusive range of non-outlier values. Both bounds are None if they could not be computed."""

    lower: float | None
    upper: float | None

    def excludes(self, value: ColumnLike) -> Column:
        """Return true for values strictly outside the bounds, and null if the value or the bounds are null."""
        return ~as_column(value).between(F.lit(self.lower), F.lit(self.upper))


@dataclass(frozen=True)
class Expectation:
    """A data quality check: an aggregate expression and its allowed range, inclusive."""

    name: str
    observed: Column
    min_allowed: float | None = None
    max_allowed: float | None = None


def nan_as_null(df: DataFrame) -> DataFrame:
    """Normalize floating-point columns for comparison: NaN becomes null, and -0.0 becomes 0.0."""
    float_columns = columns_of_type(df, (DoubleType, FloatType))
    return df.withColumns(
        {
            name: F.when(~F.isnan(as_column(name)), as_column(name) + 0)
            for name in float_columns
        }
    )


def is_complete_row(df: DataFrame) -> Column:
    """Return true for rows without a null or a non-finite number in any column."""
    all_non_null = all_of(as_column(name).isNotNull() for name in df.columns)
    return all_non_null & all_finite(columns_of_type(df, (DoubleType, FloatType)))


def count_levels(
    df: DataFrame, columns: Sequence[str], null_is_level: bool = False
) -> DataFrame:
    """Return the row count ``n`` for each ``column_name`` and distinct ``level``, cast to string."""
    level_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            as_column(name).cast("string").alias("level"),
        )
        for name in columns
    ]
    levels = df.select(F.inline(F.array(*level_structs))).filter(
        F.col("level").isNotNull() | null_is_level
    )
    return levels.groupBy("column_name", "level").agg(F.count("*").alias("n"))


def most_frequent_level() -> Column:
    """Aggregate the output of :func:`count_levels` to the most frequent level. Ties go to the smallest level."""
    return F.min(F.struct(-F.col("n"), "level"))["level"]


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, object]:
    """Compute each column's ``mean``, exact ``median`` or, for strings, ``mode``; None if it has no values."""
    if strategy == "mean":
        return (
            df.agg(*[F.avg(finite_or_null(name)).alias(name) for name in columns])
            .first()
            .asDict()
        )
    if strategy == "median":
        return column_medians(df, columns)
    if strategy == "mode":
        modes = (
            count_levels(df, columns).groupBy("column_name").agg(most_frequent_level())
        )
        return {**dict.fromkeys(columns), **dict(modes.collect())}
    raise ValueError(f"Unknown strategy {strategy!r}; use 'mean', 'median' or 'mode'.")


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls per column. Unlike ``fillna``, this widens integer columns instead of truncating the fill value."""
    return df.withColumns(
        {
            name: F.coalesce(as_column(name), F.lit(value))
            for name, value in values.items()
        }
    )


def impute(df: DataFrame, columns: Sequence[str], strategy: str) -> DataFrame:
    """Replace each column's nulls with its mean, median or mode."""
    return fill_nulls(df, compute_fill_values(df, columns, strategy))


def impute_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace null and non-finite numbers with the exact median of their group, if it has one."""
    keyed_df = df.withColumn("_peers", F.struct(*keys))
    unpivoted_df = unpivot_numeric(keyed_df, columns, ["_peers"])
    medians = exact_quantiles(
        unpivoted_df, "value", {"median": 0.5}, ["_peers", "feature"]
    )
    median_exprs = {
        name: F.max(F.when(F.col("feature") == name, F.col("median")))
        for name in columns
    }
    lookup = medians.groupBy("_peers").agg(
        F.struct(*named(median_exprs)).alias("_medians")
    )
    imputed_columns = {
        name: F.coalesce(finite_or_null(name), F.col("_medians")[name])
        for name in columns
    }
    return (
        join_lookup(keyed_df, lookup, ["_peers"])
        .withColumns(imputed_columns)
        .drop("_peers", "_medians")
    )


def compute_iqr_bounds(
    df: DataFrame,
    value: ColumnLike,
    multiplier: float = IQR_MULTIPLIER,
    weight: str | None = None,
) -> OutlierBounds:
    """Compute outlier bounds ``multiplier`` interquartile ranges below Q1 and above Q3, using exact quartiles."""
    q1, _, q3 = exact_quantiles(df, value, QUARTILES, weight=weight).first()
    return (
        OutlierBounds(None, None)
        if q1 is None
        else OutlierBounds(q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))
    )


def compute_sigma_bounds(
    df: DataFrame, value: ColumnLike, n_sigmas: float = 3.0
) -> OutlierBounds:
    """Compute outlier bounds ``n_sigmas`` sample standard deviations from the mean; both None for a constant."""
    value = finite_or_null(value)
    margin = F.when(is_non_constant(value), n_sigmas * F.stddev_samp(value))
    return OutlierBounds(*df.agg(F.avg(value) - margin, F.avg(value) + margin).first())


def compute_sequential_sigma_bounds(
    df: DataFrame, values: Sequence[Column], n_sigmas: float = 3.0
) -> list[OutlierBounds]:
    """Compute sigma bounds for each value in order, excluding rows that earlier bounds flagged as outliers."""
    bounds = []
    for value in values:
        bounds.append(compute_sigma_bounds(df, value, n_sigmas))
        df = df.filter(~holds(bounds[-1].excludes(value)))
    return bounds


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of the rules a row violates. Each condition is true for invalid rows."""
    return F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )


def count_rule_violations(
    df: DataFrame, violations_column: str, rule_names: Sequence[str]
) -> DataFrame:
    """Return one row per ``rule``, with the number of rows whose ``violations_column`` array contains it."""
    counts = df.agg(
        *[
            F.count_if(F.array_contains(violations_column, name)).alias(name)
            for name in rule_names
        ]
    )
    return counts.unpivot([], list(rule_names), "rule", "n_rejected")


def find_duplicates(
    df: DataFrame, id_column: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the id, the group's ``first_id`` and the ``occurrence`` of each row that duplicates an earlier one.

    Rows are matched by a SHA-256 digest of ``compare_columns``, so long strings are never shuffled.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*map(as_column, compare_columns))), 256))
    hashed_df = checkpoint(nan_as_null(df).select(id_column, digest.alias("_digest")))
    groups = hashed_df.groupBy("_digest").agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("_copies")
    )
    duplicates = join_lookup(
        hashed_df, groups.filter(F.col("_copies") > 1), ["_digest"], "inner"
    )
    numbered_df = with_row_number(
        duplicates.select(id_column, "first_id"),
        [id_column],
        ["first_id"],
        "occurrence",
    )
    return numbered_df.filter(F.col("occurrence") > 1)


def check_expectations(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Evaluate all expectations in one pass, returning ``check_name``, ``observed``, the bounds and ``passed``."""
    result_structs = [
        F.struct(
            F.lit(expectation.name).alias("check_name"),
            expectation.observed.cast("double").alias("observed"),
            F.lit(expectation.min_allowed).cast("double").alias("min_allowed"),
            F.lit(expectation.max_allowed).cast("double").alias("max_allowed"),
        )
        for expectation in expectations
    ]
    observed = F.col("observed")
    is_in_range = observed.between(
        F.coalesce("min_allowed", observed), F.coalesce("max_allowed", observed)
    )
    results_df = df.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return results_df.withColumn("passed", holds(is_in_range))
