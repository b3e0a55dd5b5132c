"""Test logistic regression fits that use a shared loss cache."""

import numpy as np
import pytest

from tablewright.operators.learning import estimators
from tablewright.operators.learning.estimators import (
    Logistic,
    LogisticLossCache,
    with_score,
)
from tablewright.operators.learning.preparation import PreprocessorModel
from tablewright.runtime import checkpoint
from tests.support import make_points_df


@pytest.fixture(scope="module")
def redundant(spark):
    """Build a rank-deficient dataset: numeric features, a constant, and two one-hot groups that each sum to one."""
    rng, n = np.random.default_rng(2), 12_000
    indicators = [
        np.eye(num_levels)[rng.integers(0, num_levels, n)] for num_levels in (2, 7)
    ]
    features = np.column_stack([rng.random((n, 3)) ** 4, np.zeros(n), *indicators])
    labels = (
        rng.logistic(size=n)
        < 8 * features[:, 0] + features[:, 4] - 2 * features[:, 8] - 1
    ) * 1.0
    points_df, cols = make_points_df(spark, np.column_stack([features, labels]))
    train_df = (
        PreprocessorModel.plain(cols[:-1])
        .transform(points_df)
        .selectExpr("id", "features", f"{cols[-1]} AS label")
    )
    return (
        checkpoint(train_df.coalesce(2)),
        np.column_stack([features, np.ones(n)]),
        labels,
    )


def test_fit_with_loss_cache_handles_single_class_and_raises_if_not_converged(
    redundant,
):
    train_df = redundant[0]
    single_class_df = train_df.selectExpr("features", "1.0D AS label")
    assert (
        Logistic(shared=LogisticLossCache())
        .fit(single_class_df)
        .transform(single_class_df)
        .filter("prediction = 0")
        .isEmpty()
    )
    with pytest.raises(estimators.ConvergenceError):
        Logistic(c=0.001, tolerance=1e-9, iterations=1, shared=LogisticLossCache()).fit(
            train_df
        )
