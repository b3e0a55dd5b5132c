"""Linear models solved from precomputed moments, so refitting needs no extra pass over the data.

The moments cover the feature columns, followed by the target column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame

from tablewright.functions.columns import ColumnLike
from tablewright.functions.geometry import weighted_sum
from tablewright.operators.matrices import Moments, sum_over_rows
from tablewright.shortage import TooFewRows

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """Coefficients of a linear model: an intercept and one weight per feature."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def of(cls, model: Transformer) -> LinearFit:
        """Extract the coefficients from a fitted MLlib linear model."""
        return cls(model.intercept, model.coefficients.toArray())

    def predict(self, features: Sequence[ColumnLike]) -> Column:
        """Return a column with the predicted value for each row."""
        return weighted_sum(features, self.weights) + self.intercept

    def terms(self, names: Sequence[str]) -> list[tuple[str, float]]:
        """Return ``(name, coefficient)`` pairs, starting with ``intercept``."""
        return [
            ("intercept", self.intercept),
            *zip(names, self.weights.tolist(), strict=True),
        ]


@dataclass(frozen=True)
class RidgeLooResult:
    """A ridge fit with its training and leave-one-out mean squared errors."""

    alpha: float
    fit: LinearFit
    train_mse: float
    loo_mse: float


def polynomial_terms(features: Mapping[str, Column]) -> dict[str, Column]:
    """Return the features followed by their squares and pairwise products, named ``a*b``."""
    products = {
        f"{a}*{b}": features[a] * features[b]
        for a, b in combinations_with_replacement(features, 2)
    }
    return {**features, **products}


def solve_linear(
    moments: Moments, alpha: float = 0.0, places: Sequence[int] | None = None
) -> LinearFit:
    """Fit least squares, or ridge with penalty ``alpha``, on all features or only the indices in ``places``."""
    places = list(range(len(moments.mean) - 1) if places is None else places)
    regularised = moments.scatter[np.ix_(places, places)] + alpha * np.eye(len(places))
    norms = np.sqrt(np.diag(regularised))
    if not moments.n or not norms.all():
        raise TooFewRows("there are no rows, or a feature is constant")
    normalised = regularised / np.outer(norms, norms)
    if not alpha and np.linalg.eigvalsh(normalised)[0] < _SINGULARITY_TOLERANCE:
        raise TooFewRows(
            "the features are linearly dependent, so the fit is not unique"
        )
    weights = np.linalg.solve(normalised, moments.scatter[places, -1] / norms) / norms
    return LinearFit(float(moments.mean[-1] - moments.mean[places] @ weights), weights)


def recursive_feature_elimination(
    moments: Moments, n_to_keep: int
) -> list[tuple[int | None, float]]:
    """Repeatedly refit and drop the feature with the smallest absolute weight until ``n_to_keep`` remain.

    Ties drop the later feature. Returns, for each feature, the step at which it was eliminated (None if it was
    retained) and its weight in the last fit that included it.
    """
    remaining = list(range(len(moments.mean) - 1))
    results: dict[int, tuple[int | None, float]] = {}
    while True:
        weights = dict(
            zip(
                remaining,
                solve_linear(moments, places=remaining).weights.tolist(),
                strict=True,
            )
        )
        if len(remaining) <= n_to_keep:
            results.update({index: (None, weight) for index, weight in weights.items()})
            return [results[index] for index in sorted(results)]
        weakest = min(reversed(remaining), key=lambda index: abs(weights[index]))
        results[weakest] = (len(results) + 1, weights[weakest])
        remaining.remove(weakest)


def ridge_leave_one_out(
    df: DataFrame,
    columns: Sequence[ColumnLike],
    moments: Moments,
    alphas: Sequence[float],
) -> list[RidgeLooResult]:
    """Compute the exact leave-one-out error for each alpha in a single pass, without refitting.

    A row's leave-one-out residual equals its residual under the full fit divided by ``1 - leverage``.
    """
    if moments.n < 2:
        raise TooFewRows("leaving one row out needs at least two")
    fits = [solve_linear(moments, alpha) for alpha in alphas]
    inverses = [
        np.linalg.inv(moments.scatter[:-1, :-1] + alpha * np.eye(len(columns) - 1))
        for alpha in alphas
    ]
    weights = [fit.weights for fit in fits]
    mean = moments.mean
    n = moments.n

    def sum_squared_errors(batch: np.ndarray) -> np.ndarray:
        centred = batch - mean
        x, y = centred[:, :-1], centred[:, -1]
        residuals = np.array([y - x @ weight for weight in weights])
        leverages = np.array(
            [1 / n + ((x @ inverse) * x).sum(axis=1) for inverse in inverses]
        )
        return np.stack(
            [
                (residuals**2).sum(axis=1),
                ((residuals / (1 - leverages)) ** 2).sum(axis=1),
            ],
            axis=1,
        )

    errors = sum_over_rows(df, columns, sum_squared_errors, (len(alphas), 2)) / n
    return [
        RidgeLooResult(alpha, fit, *mses)
        for alpha, fit, mses in zip(alphas, fits, errors.tolist(), strict=True)
    ]
