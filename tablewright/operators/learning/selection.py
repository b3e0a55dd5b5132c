"""Feature selection over numeric features and category levels, without materialising a column per level.

Each level is scored by its correlations with a small set of dense features: the numeric features, and the levels
frequent enough to have a strong negative correlation with another level. Any other two levels can only be collinear
through co-occurrence, which is counted separately. The levels stay in DataFrames throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import as_column, flag
from tablewright.functions.numbers import or_zero, safe_divide
from tablewright.operators.cleaning import count_levels
from tablewright.operators.joins import join_lookup
from tablewright.operators.learning.examples import LABEL_COL
from tablewright.operators.matrices import Moments, compute_moments
from tablewright.runtime import checkpoint

# Features correlated above this threshold are duplicates, such as the two indicators of a binary column.
_DUPLICATE_CORRELATION_THRESHOLD = 0.999999
# Correlations that agree to this many decimal places are treated as tied.
_TIE_DECIMALS = 12


def select_features(
    train: DataFrame,
    numeric: Mapping[str, Column],
    categorical: Sequence[str],
    keep_best: int | None,
    collinear_above: float | None,
) -> tuple[list[str], DataFrame | None]:
    """Return the selected ``numeric`` feature names and a DataFrame of the selected ``column_name`` and ``level`` pairs.

    The DataFrame is None if there are no categorical columns. When the absolute correlation of two features exceeds
    ``collinear_above``, the later one is dropped. Of the rest, the top ``keep_best`` are selected by univariate
    F-statistic against ``label``, with ties going to the earlier feature.
    """
    threshold = collinear_above or _DUPLICATE_CORRELATION_THRESHOLD
    frequent_levels = (
        _find_frequent_levels(train, categorical, threshold / (1 + threshold))
        if categorical
        else []
    )
    indicators = [
        flag(as_column(categorical[column_index]).cast("string") == level)
        for column_index, level in frequent_levels
    ]
    columns = [
        *numeric.values(),
        *indicators,
        F.col(LABEL_COL) if keep_best else F.lit(0),
    ]
    moments = compute_moments(train, columns)
    # The F-statistic increases with the absolute correlation with the label, so both give the same ranking.
    abs_corr = np.abs(moments.correlation).round(_TIE_DECIMALS)
    retained_indices = []
    for index in range(len(numeric)):
        if not (abs_corr[index, retained_indices] > threshold).any():
            retained_indices.append(index)
    ranked_indices = sorted(retained_indices, key=lambda index: -abs_corr[index, -1])
    names = [list(numeric)[index] for index in ranked_indices]
    if not categorical:
        return names[:keep_best], None

    level_keys = [
        _category_level_key(column_index, as_column(name))
        for column_index, name in enumerate(categorical)
    ]
    levels = checkpoint(
        _compute_level_correlations(train, level_keys, columns, moments)
    )
    for index in retained_indices:
        levels = levels.filter(F.col("strengths")[index] <= threshold)
    collinear_pairs = _find_collinear_levels(
        train, level_keys, levels, moments.n, threshold
    )
    for index, (column_index, level) in enumerate(frequent_levels, start=len(numeric)):
        pair = F.col("value"), _category_level_key(column_index, F.lit(level))
        correlated_df = levels.filter(F.col("strengths")[index] > threshold)
        collinear_pairs = collinear_pairs.union(
            correlated_df.select(F.least(*pair), F.greatest(*pair))
        )
    selected_df = _drop_collinear_levels(levels, collinear_pairs).withColumn(
        "strength", F.element_at("strengths", -1)
    )
    if keep_best:
        selected_df = selected_df.orderBy(F.desc("strength"), "value")
        scores = [
            *abs_corr[ranked_indices, -1],
            *[row.strength for row in selected_df.select("strength").head(keep_best)],
        ]
        top_indices = np.argsort(np.negative(scores), kind="stable")[:keep_best]
        names = names[: (top_indices < len(names)).sum()]
        selected_df = selected_df.limit(len(top_indices) - len(names))
    return names, selected_df.select(
        F.lit(list(categorical))[F.col("value.source")].alias("column_name"),
        "value.level",
    )


def _find_frequent_levels(
    train: DataFrame, categorical: Sequence[str], min_frequency: float
) -> list[tuple[int, str]]:
    """Return ``(column index, level)`` for the few levels whose relative frequency exceeds ``min_frequency``."""
    levels = count_levels(train, categorical).filter(
        F.col("n") > min_frequency * train.count()
    )
    return sorted(
        (categorical.index(row.column_name), row.level) for row in levels.collect()
    )


def _category_level_key(column_index: int, level: Column) -> Column:
    """Build a struct key that identifies a level of a categorical column and sorts in feature vector order."""
    return F.struct(
        F.lit(column_index).alias("source"), level.cast("string").alias("level")
    )


def _compute_level_correlations(
    train: DataFrame, level_keys: list[Column], columns: list[Column], moments: Moments
) -> DataFrame:
    """Return each level's key (``value``), frequency (``share``) and absolute correlations with ``columns`` (``strengths``)."""
    names = [f"column{index}" for index in range(len(columns))]
    exploded_df = train.select(F.explode(F.array(*level_keys)), *columns).toDF(
        "value", *names
    )
    frequency = F.count("*") / moments.n
    odds = or_zero(safe_divide(frequency, 1 - frequency))
    # Point-biserial correlation, derived from the column's mean over the rows where the indicator is 1.
    correlations = [
        (
            F.round(F.abs(F.sqrt(odds) * (F.avg(name) - mean) / std), _TIE_DECIMALS)
            if std > 0
            else F.lit(0.0)
        )
        for name, mean, std in zip(
            names, moments.mean.tolist(), moments.std.tolist(), strict=True
        )
    ]
    by_level = exploded_df.filter(F.col("value.level").isNotNull()).groupBy("value")
    return by_level.agg(
        frequency.alias("share"), F.array(*correlations).alias("strengths")
    )


def _find_collinear_levels(
    train: DataFrame,
    level_keys: list[Column],
    levels: DataFrame,
    n_rows: int,
    threshold: float,
) -> DataFrame:
    """Return pairs of ``levels`` from different columns whose indicators are correlated above ``threshold``."""
    if len(level_keys) < 2:
        return levels.select(
            F.col("value").alias("earlier"), F.col("value").alias("later")
        ).limit(0)
    # Pre-aggregate rows with identical levels, so that pairs are generated once per distinct combination.
    names = [f"value{column_index}" for column_index in range(len(level_keys))]
    combination_counts = (
        train.select(*[key["level"] for key in level_keys])
        .toDF(*names)
        .groupBy(*names)
        .count()
    )
    combination_keys = [
        _category_level_key(column_index, F.col(name))
        for column_index, name in enumerate(names)
    ]
    pair_structs = [
        F.struct(a.alias("earlier"), b.alias("later"))
        for a, b in combinations(combination_keys, 2)
    ]
    exploded_df = combination_counts.select(F.inline(F.array(*pair_structs)), "count")
    pairs = exploded_df.groupBy("earlier", "later").agg(F.sum("count").alias("count"))
    for side in ("earlier", "later"):
        pairs = join_lookup(
            pairs,
            levels.select("value", "share").toDF(side, f"share_{side}"),
            [side],
            "inner",
        )
    p = F.col("share_earlier")
    q = F.col("share_later")
    correlation = F.try_divide(
        F.col("count") / n_rows - p * q, F.sqrt(p * (1 - p) * q * (1 - q))
    )
    return pairs.filter(F.round(correlation, _TIE_DECIMALS) > threshold).select(
        "earlier", "later"
    )


def _drop_collinear_levels(levels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Greedily drop the ``later`` level of each collinear pair, unless its ``earlier`` level was itself dropped."""
    pairs = pairs.filter(F.col("earlier") != F.col("later"))
    pairs = checkpoint(
        pairs.join(
            levels.select(F.col("value").alias("earlier")), "earlier", "left_semi"
        )
    )
    while not pairs.isEmpty():
        # A level that is no longer paired with an earlier level is guaranteed to be kept.
        resolved_pairs = pairs.join(
            pairs.select(F.col("later").alias("earlier")), "earlier", "left_anti"
        )
        dropped_levels = checkpoint(resolved_pairs.select("later").distinct())
        levels = levels.join(dropped_levels.toDF("value"), "value", "left_anti")
        unresolved_pairs = pairs.join(dropped_levels, "later", "left_anti").join(
            dropped_levels.toDF("earlier"), "earlier", "left_anti"
        )
        pairs = checkpoint(unresolved_pairs)
    return levels
