"""MLlib estimators that use the textbook parameterisation of regularisation and learning rates."""

from __future__ import annotations

import threading
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    PolynomialExpansion,
    SQLTransformer,
    VarianceThresholdSelector,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import DEFAULT_SEED
from tablewright.operators.learning.examples import FEATURES_COL, LABEL_COL
from tablewright.operators.learning.newton import LogLoss
from tablewright.operators.learning.trees import (
    BoostedClassifier,
    BoostedRegressor,
    ForestClassifier,
    ForestRegressor,
    TreeClassifier,
    TreeRegressor,
)
from tablewright.operators.matrices import replace_zero_divisors
from tablewright.runtime import create_local_df
from tablewright.shortage import TooFewRows

WEIGHT_COL = "weight"
IMPORTANCES_SCHEMA = "importance_rank int, feature string, importance double"

# When MLlib cannot solve the normal equations directly, it iterates on them without rescanning the data,
# so running to full convergence is cheap.
_NORMAL_SOLVER_PARAMS = {
    "solver": "normal",
    "standardization": False,
    "tol": 0.0,
    "maxIter": 10_000,
}
_LBFGS_SOLVER_PARAMS = {**_NORMAL_SOLVER_PARAMS, "solver": "l-bfgs", "tol": 1e-9}
_MAX_NORMAL_SOLVER_FEATURES = 4096
_PENALTY_WEIGHTS = {"none": (0.0, 0.0), "l1": (1.0, 0.0), "l2": (0.0, 1.0)}
_STOPPING_THRESHOLDS = (100.0, 0.1, 0.0)
_MIN_ERROR = 1e-100
# With fewer rows, gradient steps are already cheap; with more features, the Hessian costs more than the passes it saves.
_MIN_ROWS_FOR_LOSS_CACHE = 10_000
_MAX_FEATURES_FOR_LOSS_CACHE = 128
_TREE_PARAMS = {"seed": DEFAULT_SEED}
# Caching each row's node ID avoids sending all trees to the executors on every pass.
_FOREST_PARAMS = {**_TREE_PARAMS, "cacheNodeIds": True}
_MODEL_OUTPUT_COLS = (
    "prediction",
    "rawPrediction",
    "probability",
    "_terms",
    "_varying",
)


class Ridge(Estimator):
    """Ridge regression: minimises the sum of squared errors plus ``alpha`` times the sum of squared weights.

    The intercept is not penalised. ``alpha=0`` is ordinary least squares; ``degree=2`` adds all squares and
    pairwise interactions.
    """

    def __init__(self, alpha: float = 1.0, degree: int = 1) -> None:
        super().__init__()
        self.alpha, self.degree = alpha, degree

    def _fit(self, dataset: DataFrame) -> Transformer:
        n_rows, label_stddev = dataset.agg(
            F.count("*"), F.stddev_pop(LABEL_COL)
        ).first()
        if not n_rows:
            raise TooFewRows("no rows to fit a linear model to")
        stages = []
        n_features = len(dataset.select(FEATURES_COL).first()[0])
        if self.degree > 1:
            expansion = PolynomialExpansion(
                degree=self.degree, inputCol=FEATURES_COL, outputCol="_terms"
            )
            # Drop constant terms, such as the product of two mutually exclusive indicators. MLlib does not
            # penalise them, which would prevent it from solving the normal equations directly.
            selector = VarianceThresholdSelector(
                featuresCol="_terms", outputCol="_varying"
            )
            selector_model = selector.fit(expansion.transform(dataset))
            n_features = len(selector_model.selectedFeatures)
            stages = [expansion, selector_model] if n_features else []
        # Rescale alpha: MLlib regularises the mean error and divides the L2 penalty by the label's standard deviation.
        regressor = LinearRegression(
            featuresCol=stages[-1].getOutputCol() if stages else FEATURES_COL,
            regParam=self.alpha * label_stddev / n_rows,
            **(
                _NORMAL_SOLVER_PARAMS
                if n_features <= _MAX_NORMAL_SOLVER_FEATURES
                else _LBFGS_SOLVER_PARAMS
            ),
        )
        return (Pipeline(stages=[*stages, regressor]) if stages else regressor).fit(
            dataset
        )


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit stops before reaching its tolerance."""


class LogisticLossCache:
    """Shares one log loss across :class:`Logistic` fits on the same DataFrame. The first fit populates the entry."""

    def __init__(self) -> None:
        self._locks: dict[DataFrame, threading.Lock] = {}
        self._losses: dict[DataFrame, LogLoss | None] = {}

    def of(self, rows: DataFrame) -> LogLoss | None:
        """Return the cached log loss, or None if the data is too small or too wide to benefit from Newton's method."""
        with self._locks.setdefault(rows, threading.Lock()):
            if rows not in self._losses:
                n_features = (
                    len(rows.select(FEATURES_COL).first()[0])
                    if rows.count() >= _MIN_ROWS_FOR_LOSS_CACHE
                    else 0
                )
                self._losses[rows] = (
                    LogLoss(rows, n_features)
                    if 0 < n_features <= _MAX_FEATURES_FOR_LOSS_CACHE
                    else None
                )
            return self._losses[rows]


class Logistic(Estimator):
    """Logistic regression: minimises ``c`` times the total log loss plus a penalty on the weights (not the intercept).

    The penalty is ``l1`` (sum of absolute weights), ``l2`` (half the sum of squared weights) or ``none``. A fit is
    accepted only if :meth:`steepest_slope` is within ``tolerance``. If MLlib stops too early, the fit is retried with
    a stricter stopping threshold. Failing to converge within ``iterations`` raises :class:`ConvergenceError`.

    On large datasets, fits with the same ``shared`` cache use Newton's method from a common starting point,
    to the same tolerance.
    """

    def __init__(
        self,
        penalty: str = "l2",
        c: float = 1.0,
        tolerance: float = 1e-4,
        iterations: int = 10_000,
        shared: LogisticLossCache | None = None,
    ) -> None:
        super().__init__()
        self.penalty = penalty
        self.c = c
        self.tolerance = tolerance
        self.iterations = iterations
        self.shared = shared

    def penalty_of(self, weights: np.ndarray) -> float:
        """Return the regularisation penalty for the given weights."""
        return float(
            {"none": 0.0, "l1": np.abs(weights).sum(), "l2": weights @ weights / 2}[
                self.penalty
            ]
        )

    def steepest_slope(self, model: Transformer, dataset: DataFrame) -> float:
        """Return the max norm of the per-row objective's (sub)gradient over weights and intercept; 0 at the optimum.

        To be scale invariant, features are treated as centred and scaled by ``sqrt(variance + L2 curvature)``.
        Runs in a single pass and does not densify sparse vectors.
        """
        label = F.col(LABEL_COL).cast("int")
        features = F.col(FEATURES_COL)
        # Summarizer only supports positive weights, so sum absolute errors per class and apply the signs afterwards.
        abs_error = F.greatest(
            vector_to_array(F.col("probability"))[1 - label], F.lit(_MIN_ERROR)
        )
        agg_exprs = [
            F.count("*"),
            Summarizer.sum(features),
            Summarizer.normL2(features),
        ]
        agg_exprs += [F.sum(abs_error), Summarizer.sum(features, abs_error)]
        class_stats = (
            model.transform(dataset).groupBy(1 - 2 * label).agg(*agg_exprs).collect()
        )
        signs, counts, feature_sums, norms, error_sums, weighted_sums = map(
            np.array, zip(*class_stats, strict=True)
        )

        n_rows = counts.sum()
        means = feature_sums.sum(axis=0) / n_rows
        weights = model.coefficients.toArray()
        l1, l2 = (
            penalty_weight / (self.c * n_rows)
            for penalty_weight in _PENALTY_WEIGHTS[self.penalty]
        )
        intercept_gradient = signs @ error_sums / n_rows
        gradient = (
            signs @ weighted_sums / n_rows
            - means * intercept_gradient
            + l2 * weights
            + l1 * np.sign(weights)
        )
        abs_subgradient = np.maximum(np.abs(gradient) - l1 * (weights == 0), 0)
        variances = np.maximum(np.square(norms).sum(axis=0) / n_rows - means**2, 0)
        return float(
            (abs_subgradient / replace_zero_divisors(np.sqrt(variances + l2))).max(
                initial=abs(intercept_gradient)
            )
        )

    def _fit(self, dataset: DataFrame) -> Transformer:
        l1, l2 = _PENALTY_WEIGHTS[self.penalty]
        loss = self.shared and self.shared.of(dataset)
        if loss and (
            model := loss.minimise(
                l1 / self.c, l2 / self.c, self.tolerance, self.iterations
            )
        ):
            return model
        if not (n_rows := dataset.count()):
            raise TooFewRows("no rows to fit a logistic model to")
        estimator = LogisticRegression(
            regParam=(l1 + l2) / (self.c * n_rows),
            elasticNetParam=l1,
            standardization=False,
            family="binomial",
            maxIter=self.iterations,
        )
        # MLlib stops on small improvements in the objective, which scale with the square of the gradient.
        for tol_factor in _STOPPING_THRESHOLDS:
            model = estimator.setTol(tol_factor * self.tolerance**2).fit(dataset)
            if (gradient_norm := self.steepest_slope(model, dataset)) <= self.tolerance:
                return model
            if model.summary.totalIterations >= self.iterations:
                break
        raise ConvergenceError(
            f"A logistic fit ended at a slope of {gradient_norm:.2g}, above its tolerance of {self.tolerance}."
        )


class LogTargetRegressor(Estimator):
    """Fits the wrapped estimator on ``ln(offset + label)`` and converts predictions back to the original scale."""

    def __init__(self, estimator: Estimator, offset: float = 0.0) -> None:
        super().__init__()
        self.estimator = estimator
        self.offset = float(offset)

    def _fit(self, dataset: DataFrame) -> Transformer:
        model = self.estimator.fit(
            dataset.withColumn(LABEL_COL, F.log(F.col(LABEL_COL) + self.offset))
        )
        inverse_sql = f"SELECT * EXCEPT (prediction), exp(prediction) - {self.offset} AS prediction FROM __THIS__"
        return PipelineModel([model, SQLTransformer(statement=inverse_sql)])


class ScoreSelector(
    Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces a model's output columns with one score: a regressor's prediction or the probability of class 1."""

    def __init__(self, name: str = "score") -> None:
        super().__init__()
        self._set(outputCol=name)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_classifier = "probability" in dataset.columns
        score = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return dataset.withColumn(self.getOutputCol(), score).drop(*_MODEL_OUTPUT_COLS)


def with_score(rows: DataFrame, model: Transformer, name: str = "score") -> DataFrame:
    """Add a model's score column and drop its other outputs, so that another model can be applied next."""
    return ScoreSelector(name).transform(model.transform(rows))


def get_linear_coefficients(model: Transformer) -> np.ndarray:
    """Return a linear model's coefficients, or the concatenated coefficients of a pipeline's linear stages."""
    if isinstance(model, PipelineModel):
        return np.concatenate(
            [get_linear_coefficients(stage) for stage in model.stages]
        )
    return (
        model.coefficients.toArray() if hasattr(model, "coefficients") else np.empty(0)
    )


def lasso(alpha: float = 1.0) -> Estimator:
    """Create a lasso regressor that minimises half the mean squared error plus ``alpha`` times the weights' L1 norm."""
    return LinearRegression(
        regParam=alpha, elasticNetParam=1.0, **_NORMAL_SOLVER_PARAMS
    )


def gradient_linear_regressor(iterations: int = 200) -> Estimator:
    """Create an L-BFGS least-squares regressor (one pass per step) for data too wide for the normal equations."""
    return LinearRegression(solver="l-bfgs", tol=1e-8, maxIter=iterations)


def tree_regressor(max_depth: int, min_leaf: int = 1, **params: object) -> Estimator:
    """Create a decision tree regressor with squared-error loss."""
    return TreeRegressor(
        maxDepth=max_depth, minInstancesPerNode=min_leaf, **_TREE_PARAMS | params
    )


def tree_classifier(
    max_depth: int, min_leaf: int = 1, criterion: str = "entropy", **params: object
) -> Estimator:
    """Create a decision tree classifier that splits on ``entropy`` or ``gini`` impurity."""
    size_params = {"maxDepth": max_depth, "minInstancesPerNode": min_leaf}
    return TreeClassifier(impurity=criterion, **size_params, **_TREE_PARAMS | params)


def forest_regressor(
    n_trees: int, max_depth: int, min_leaf: int = 1, **params: object
) -> Estimator:
    """Create a random forest regressor that considers all features at each split."""
    size_params = {
        "numTrees": n_trees,
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf,
    }
    return ForestRegressor(
        **size_params, **{"featureSubsetStrategy": "all"} | _FOREST_PARAMS | params
    )


def forest_classifier(
    n_trees: int, max_depth: int, min_leaf: int = 1, **params: object
) -> Estimator:
    """Create a random forest classifier that samples ``sqrt(n_features)`` features at each split."""
    size_params = {
        "numTrees": n_trees,
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf,
    }
    return ForestClassifier(
        **size_params, **{"featureSubsetStrategy": "sqrt"} | _FOREST_PARAMS | params
    )


def boosted_regressor(
    n_trees: int, max_depth: int, rate: float, **params: object
) -> Estimator:
    """Create a squared-error boosted regressor. Each tree after the first adds ``rate`` times its residual fit."""
    # Halve the learning rate because MLlib fits each tree to twice the residual.
    return BoostedRegressor(
        maxIter=n_trees, maxDepth=max_depth, stepSize=rate / 2, **_TREE_PARAMS | params
    )


def boosted_classifier(
    n_trees: int, max_depth: int, rate: float, **params: object
) -> Estimator:
    """Create a gradient-boosted binary classifier with log loss and learning rate ``rate``."""
    return BoostedClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=rate, **_TREE_PARAMS | params
    )


def feature_importances(
    spark: SparkSession, model: Transformer, feature_names: Sequence[str] | DataFrame
) -> DataFrame:
    """Rank each ``feature`` by tree importance or absolute linear coefficient, in descending order.

    ``feature_names`` is a list in vector order, or a DataFrame with ``place`` (vector index) and ``feature`` columns.
    """
    values = (
        model.featureImportances
        if hasattr(model, "featureImportances")
        else model.coefficients
    )
    magnitudes = np.abs(values.toArray())
    indices = np.argsort(-magnitudes, kind="stable").tolist()
    ranks = range(1, len(indices) + 1)
    importances = magnitudes[indices].tolist()
    if not isinstance(feature_names, DataFrame):
        rows = zip(
            ranks, [feature_names[index] for index in indices], importances, strict=True
        )
        return create_local_df(spark, rows, IMPORTANCES_SCHEMA)
    rows = zip(ranks, indices, importances, strict=True)
    ranked_df = create_local_df(
        spark, rows, "importance_rank int, place int, importance double"
    )
    return ranked_df.join(feature_names, "place").select(
        "importance_rank", "feature", "importance"
    )
