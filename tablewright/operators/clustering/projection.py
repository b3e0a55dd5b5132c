"""Principal component analysis (PCA) of feature columns and of pairwise cosine distances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import as_column
from tablewright.functions.geometry import dot_product, vector_norm, weighted_sum
from tablewright.functions.numbers import safe_divide
from tablewright.operators.matrices import compute_moments, replace_zero_divisors
from tablewright.runtime import checkpoint

# Per-row component variance below this tolerance is rounding error and is treated as zero.
_VARIANCE_TOLERANCE = 1e-13


def principal_components(
    df: DataFrame,
    features: Sequence[str],
    output_columns: Sequence[str],
    standardize: bool = True,
) -> tuple[DataFrame, list[float]]:
    """Add centred coordinates on the top principal components, and return their explained variance ratios.

    Each component's sign makes its largest-magnitude loading positive. A zero-variance component yields 0.
    """
    moments = compute_moments(df, features)
    scale = (
        replace_zero_divisors(moments.std) if standardize else np.ones(len(features))
    )
    covariance = moments.scatter / np.outer(scale, scale) / max(moments.n, 1)
    variances, components = _top_eigenpairs(
        covariance, len(output_columns), _VARIANCE_TOLERANCE * np.trace(covariance)
    )
    centred = [
        as_column(name) - mean
        for name, mean in zip(features, moments.mean.tolist(), strict=True)
    ]
    coordinates = {}
    for name, component in zip(output_columns, components, strict=True):
        sign = np.sign(component[np.abs(component).round(12).argmax()])
        coordinates[name] = weighted_sum(centred, sign * component / scale) + 0.0
    return (
        df.withColumns(coordinates),
        (variances / replace_zero_divisors(np.trace(covariance))).tolist(),
    )


def cosine_distance_pca(
    df: DataFrame,
    key: str,
    vector_column: str,
    dimensions: int,
    output_columns: Sequence[str],
) -> DataFrame:
    """Return each non-zero vector's coordinates on the principal components of the n x n cosine distance matrix.

    The matrix is never materialized. With unit vectors as the rows of U, it equals ``1 - U U'``, so its
    components can be computed exactly from two ``dimensions`` x ``dimensions`` matrices. Each component's
    sign makes its largest-magnitude coordinate positive.
    """
    unit_vector = F.zip_with(
        vector_column,
        F.array_repeat(vector_norm(vector_column), dimensions),
        lambda x, norm: safe_divide(x, norm),
    )
    normalized_df = checkpoint(df.select(key, unit_vector.alias("unit"))).filter(
        F.col("unit")[0].isNotNull()
    )
    moments = compute_moments(
        normalized_df, [F.col("unit")[index] for index in range(dimensions)]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.scatter + moments.n * np.outer(moments.mean, moments.mean)
    )
    gram_root = eigenvectors * np.sqrt(eigenvalues.clip(min=0))
    _, components = _top_eigenpairs(
        gram_root.T @ moments.scatter @ gram_root,
        len(output_columns),
        _VARIANCE_TOLERANCE * moments.n**2,
    )

    coordinates = [
        (dot_product("unit", F.lit(loading)) - float(moments.mean @ loading)).alias(
            name
        )
        for name, loading in zip(output_columns, components @ gram_root.T, strict=True)
    ]
    projected_df = normalized_df.select(key, *coordinates)
    extreme_exprs = [
        F.min(F.struct(-F.round(F.abs(name), 10), key, name))[name]
        for name in output_columns
    ]
    signs = [
        -1.0 if (extreme or 0) < 0 else 1.0
        for extreme in projected_df.agg(*extreme_exprs).first()
    ]
    return projected_df.withColumns(
        {
            name: F.col(name) * sign + 0.0
            for name, sign in zip(output_columns, signs, strict=True)
        }
    )


def _top_eigenpairs(
    matrix: np.ndarray, count: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues and their eigenvectors as rows, zeroing both where the value is <= ``tolerance``."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    eigenvalues = eigenvalues[::-1][:count]
    eigenvectors = eigenvectors.T[::-1][:count]
    above_tolerance = eigenvalues > tolerance
    return (
        np.where(above_tolerance, eigenvalues, 0.0),
        eigenvectors * above_tolerance[:, None],
    )
