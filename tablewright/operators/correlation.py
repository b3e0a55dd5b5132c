"""Pairwise and target correlations, and correlation-based feature selection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import as_column
from tablewright.functions.numbers import (
    all_finite,
    clamp,
    finite_or_null,
    or_zero,
    safe_divide,
    is_non_constant,
)
from tablewright.operators.joins import fill_missing_keys, join_lookup
from tablewright.operators.matrices import sum_over_rows
from tablewright.operators.quantiles import unpivot_numeric
from tablewright.operators.ranking import ranked_values, with_row_number
from tablewright.operators.significance import p_value
from tablewright.runtime import checkpoint, create_local_df

COLLINEARITY_THRESHOLD = 0.75

# Scores equal to this many decimal places are tied; smaller differences are floating-point noise.
_TIE_DECIMAL_PLACES = 12


def correlation_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Compute Pearson's ``r`` for each pair of columns over the ``n`` rows where both are finite, strongest first.

    ``drop_b`` marks the second column of a pair as redundant when ``abs(r)`` exceeds ``threshold``.
    """
    columns = sorted(columns)
    approx_medians = (
        unpivot_numeric(df, columns)
        .groupBy("feature")
        .agg(F.percentile_approx("value", 0.5, 100))
    )
    median_by_column = dict(approx_medians.collect())
    # Centre each column on its approximate median, so that large offsets and outliers cause no loss of precision.
    offsets = np.array([median_by_column.get(name, 0.0) for name in columns])

    def compute_pairwise_sums(batch: np.ndarray) -> np.ndarray:
        finite_mask = np.isfinite(batch).astype(float)
        values = np.where(finite_mask > 0, batch - offsets, 0.0)
        return np.stack(
            [
                finite_mask.T @ finite_mask,
                values.T @ finite_mask,
                (values**2).T @ finite_mask,
                values.T @ values,
            ]
        )

    n, sums, sum_squares, sum_products = sum_over_rows(
        df, columns, compute_pairwise_sums, (4, len(columns), len(columns))
    )
    sum_sq_deviations = sum_squares - sums**2 / np.maximum(n, 1)
    has_variance = sum_sq_deviations > sum_squares * 1e-13
    pairs = []
    for a, b in combinations(range(len(columns)), 2):
        r = None
        if has_variance[a, b] and has_variance[b, a]:
            comoment = sum_products[a, b] - sums[a, b] * sums[b, a] / n[a, b]
            r = float(
                np.clip(
                    comoment
                    / math.sqrt(sum_sq_deviations[a, b] * sum_sq_deviations[b, a]),
                    -1,
                    1,
                )
            )
        pairs.append((columns[a], columns[b], int(n[a, b]), r))
    pairs.sort(
        key=lambda pair: (
            math.inf if pair[3] is None else -round(abs(pair[3]), _TIE_DECIMAL_PLACES)
        )
    )
    rows = [
        (*pair, rank, abs(pair[3] or 0) > threshold)
        for rank, pair in enumerate(pairs, start=1)
    ]
    schema = "column_a string, column_b string, n bigint, r double, strength_rank int, drop_b boolean"
    return create_local_df(df.sparkSession, rows, schema)


def drop_collinear(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop the columns that :func:`correlation_pairs` marked as redundant."""
    return df.drop(*{pair.column_b for pair in pairs.filter("drop_b").collect()})


def pearson(x: Column, y: Column) -> Column:
    """Return a Pearson correlation aggregate that yields null instead of raising if either input is constant."""
    r = safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), clamp(r, -1.0, 1.0))


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each numeric ``feature``'s correlation ``r`` with the target, over the ``n`` rows where both are finite."""
    pairs = unpivot_numeric(
        df.filter(all_finite([target])).withColumn("_y", finite_or_null(target)),
        features,
        ["_y"],
    )
    correlations = pairs.groupBy("feature").agg(
        F.count("*").alias("n"), pearson(F.col("value"), F.col("_y")).alias("r")
    )
    return _fill_missing_features(correlations, features)


def one_hot_correlations(
    df: DataFrame, categorical_columns: Sequence[str], target: str
) -> DataFrame:
    """Compute the correlation ``r`` between the target and each one-hot ``feature`` of the categorical columns.

    It is derived from each level's count and target mean, so the indicator columns are never materialized.
    """
    labelled_df = df.filter(all_finite([target])).withColumn(
        "_y", finite_or_null(target)
    )
    n, mean, std = labelled_df.agg(
        F.count("*"), F.avg("_y"), F.when(is_non_constant("_y"), F.stddev_pop("_y"))
    ).first()
    feature_names = F.array(
        *[F.concat(F.lit(f"{name}_"), as_column(name)) for name in categorical_columns]
    )
    exploded_df = labelled_df.select(
        "_y", F.posexplode(feature_names).alias("_source", "feature")
    ).dropna(subset="feature")
    level_count = F.count("*")
    r = safe_divide(F.avg("_y") - F.lit(mean), F.lit(std).cast("double")) * F.sqrt(
        safe_divide(level_count, n - level_count)
    )
    correlations = exploded_df.groupBy("_source", "feature").agg(
        clamp(r, -1.0, 1.0).alias("r")
    )
    return correlations.select("feature", F.lit(n).cast("long").alias("n"), "r")


def rank_by_f_score(correlations: DataFrame, top_k: int) -> DataFrame:
    """Add each feature's univariate ``f_score`` and ``feature_rank``, and flag the ``top_k`` as ``selected``."""
    r_squared = F.col("r") ** 2
    f_score = F.when(
        F.round(r_squared, _TIE_DECIMAL_PLACES) < 1,
        safe_divide(r_squared, 1 - r_squared) * (F.col("n") - 2),
    )
    sort_key = F.round(F.log1p("f_score"), _TIE_DECIMAL_PLACES - 2)
    ranked_df = with_row_number(
        correlations.withColumn("f_score", f_score),
        [sort_key.desc_nulls_last(), "feature"],
    )
    rank = F.col("position")
    return ranked_df.withColumns(
        {"feature_rank": rank.cast("int"), "selected": rank <= top_k}
    ).drop("position")


def spearman(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute each feature's Spearman rank correlation ``rho`` with the target, and its two-sided ``p_value``."""
    unpivoted_df = unpivot_numeric(
        df.filter(all_finite([target])).withColumn("y", finite_or_null(target)),
        features,
        ["y"],
    )
    pairs = checkpoint(
        unpivoted_df.groupBy("feature", F.col("value").alias("x"), "y").agg(
            F.count("*").alias("copies")
        )
    )
    marginals = pairs.unpivot(["feature", "copies"], ["x", "y"], "axis", "level")
    ranks = ranked_values(marginals, "level", ["feature", "axis"], weight="copies")
    centred_rank = F.col("midrank") - (F.col("total_n") + 1) / 2
    for axis in ("x", "y"):
        lookup = ranks.filter(F.col("axis") == axis)
        lookup = lookup.select(
            "feature", F.col("value").alias(axis), centred_rank.alias(f"rank_{axis}")
        )
        pairs = join_lookup(pairs, lookup, ["feature", axis])

    def sum_products(left: str, right: str) -> Column:
        return F.sum(F.col(left) * F.col(right) * F.col("copies"))

    denominator = F.sqrt(
        sum_products("rank_x", "rank_x") * sum_products("rank_y", "rank_y")
    )
    rho = F.when(
        F.sum("copies") >= 3,
        clamp(safe_divide(sum_products("rank_x", "rank_y"), denominator), -1.0, 1.0),
    )
    correlations = pairs.groupBy("feature").agg(
        F.sum("copies").alias("n"), rho.alias("rho")
    )
    rho, dof = F.col("rho"), F.col("n") - 2
    two_sided_p = p_value(rho * F.sqrt(safe_divide(dof, 1 - rho * rho)), df=dof)
    return _fill_missing_features(correlations, features).withColumn(
        "p_value", F.when(F.abs(rho) == 1, 0.0).otherwise(two_sided_p)
    )


def _fill_missing_features(
    correlations: DataFrame, features: Sequence[str]
) -> DataFrame:
    return fill_missing_keys(correlations, "feature", features).withColumn(
        "n", or_zero("n")
    )
