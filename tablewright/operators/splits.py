"""Deterministic splits, folds and shuffles.

Random values come from a seeded hash of a key, so results do not depend on partitioning or row
order, and a retried task produces the same values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike
from tablewright.functions.numbers import DEFAULT_SEED, deterministic_uniform
from tablewright.operators.ranking import with_row_number

DEFAULT_NUM_FOLDS = 5

_OVERSAMPLING_FACTOR = 1.5


def random_split(
    key: ColumnLike, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> Column:
    """Return the name of the split assigned to each key. No shuffle is needed, but split sizes are approximate."""
    random_value = deterministic_uniform(key, "split", seed) * sum(weights.values())
    *leading_names, last_name = weights
    cases = [
        F.when(random_value < bound, name)
        for name, bound in zip(
            leading_names, accumulate(weights.values()), strict=False
        )
    ]
    return F.coalesce(*cases, F.lit(last_name))


def random_holdout(
    key: ColumnLike, fraction: float, name: str = "test", seed: int = DEFAULT_SEED
) -> Column:
    """Return ``name`` for a random fraction of the keys and ``train`` for the rest."""
    return random_split(key, {"train": 1 - fraction, name: fraction}, seed)


def random_fold(
    key: ColumnLike, folds: int = DEFAULT_NUM_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return a random zero-based fold index for each key."""
    return F.floor(deterministic_uniform(key, "fold", seed) * folds).cast("int")


def stratified_split(
    df: DataFrame,
    key: str,
    label: str | None,
    holdout_fraction: float,
    holdout_name: str = "test",
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` and ``fold`` columns with exact stratification by class.

    In a class of n rows, ``n * holdout_fraction`` (rounded half up) are held out with a null fold. The
    rest are ``train`` and are assigned to folds round-robin, so fold sizes differ by at most one.
    """
    strata_cols = [label] if label else []
    shuffled = with_row_number(
        df,
        [deterministic_uniform(key, "stratify", seed), key],
        strata_cols,
        "_turn",
        "_class_size",
    )
    train_index = (
        F.col("_turn") - _class_split_boundary(Fraction(str(holdout_fraction))) - 1
    )
    assignments = {
        "split": F.when(train_index < 0, holdout_name).otherwise("train"),
        "fold": F.when(train_index >= 0, train_index % folds).cast("int"),
    }
    return shuffled.withColumns(assignments).drop("_turn", "_class_size")


def stratified_multiway_split(
    df: DataFrame,
    key: str,
    label: str,
    weights: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` name, dividing each class at the cumulative weights with boundaries rounded half up."""
    shuffled = with_row_number(
        df,
        [deterministic_uniform(key, "stratify", seed), key],
        [label],
        "_turn",
        "_class_size",
    )
    bounds = list(accumulate(Fraction(str(weight)) for weight in weights.values()))
    cases = [
        F.when(F.col("_turn") <= _class_split_boundary(bound / bounds[-1]), name)
        for name, bound in zip(weights, bounds, strict=True)
    ]
    return shuffled.withColumn("split", F.coalesce(*cases)).drop("_turn", "_class_size")


def assign_folds(
    df: DataFrame,
    key: str,
    label: str | None = None,
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column balanced within each class: random, or contiguous key ranges if ``seed`` is None."""
    if seed is not None:
        return stratified_split(df, key, label, 0, folds=folds, seed=seed).drop("split")
    ordered = with_row_number(
        df, [key], [label] if label else [], "_turn", "_class_size"
    )
    fold = _integer_divide((F.col("_turn") - 1) * folds, F.col("_class_size"))
    return ordered.withColumn("fold", fold.cast("int")).drop("_turn", "_class_size")


def ordered_split(
    df: DataFrame, order: Sequence[ColumnLike], test_fraction: float
) -> DataFrame:
    """Add ``split``: ``test`` for the last ``n * test_fraction`` rows (rounded up) and ``train`` for the rest."""
    train_fraction = 1 - Fraction(str(test_fraction))
    n_train = _integer_divide(
        F.col("_rows_in_all") * train_fraction.numerator, train_fraction.denominator
    )
    ordered = with_row_number(df, order, name="_turn", size="_rows_in_all")
    split = F.when(F.col("_turn") <= n_train, "train").otherwise("test")
    return ordered.withColumn("split", split).drop("_turn", "_rows_in_all")


def shuffle_rows(
    df: DataFrame, key: str, name: str = "position", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a column with a random permutation of 1 to n. The first k positions form a uniform sample."""
    return with_row_number(
        df, [deterministic_uniform(key, "shuffle", seed), key], name=name
    )


def bounded_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``size`` rows, or all if there are fewer. Rows are prefiltered before reaching a single task."""
    random_value = deterministic_uniform(key, "sample", seed)
    return (
        df.filter(random_value * df.count() < _OVERSAMPLING_FACTOR * size)
        .orderBy(random_value, key)
        .limit(size)
    )


def _class_split_boundary(fraction: Fraction) -> Column:
    return _integer_divide(
        2 * fraction.numerator * F.col("_class_size") + fraction.denominator,
        2 * fraction.denominator,
    )


def _integer_divide(dividend: Column, divisor: int | Column) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
