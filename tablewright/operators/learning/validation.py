"""Evaluate estimators on held-out data. Each fit is a Spark job, and several run concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.functions.numbers import DEFAULT_SEED, deterministic_uniform
from tablewright.operators.learning.binned import BinnedDataset
from tablewright.operators.learning.estimators import with_score
from tablewright.operators.learning.examples import LABEL_COL
from tablewright.operators.learning.histograms import NO_FOLD
from tablewright.operators.learning.trees import bin_rows_if_supported, can_use_bins
from tablewright.operators.metrics import binary_metrics, regression_measures
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.splits import DEFAULT_NUM_FOLDS
from tablewright.runtime import checkpoint, parallel_map
from tablewright.shortage import require_rows

Metrics = Sequence[Column]


@dataclass(frozen=True)
class EvaluationResult:
    """A fitted model with its validation metrics and, optionally, its training metrics."""

    model: Transformer
    valid: Row
    train: Row | None


def classifier_metrics() -> Metrics:
    """Return the metric expressions for a binary classifier."""
    return named(binary_metrics(F.col(LABEL_COL) == 1, F.col("prediction") == 1))


def regressor_metrics() -> Metrics:
    """Return the metric expressions for a regression model."""
    return named(regression_measures(LABEL_COL, "prediction"))


def evaluate_model(model: Transformer, df: DataFrame, metrics: Metrics) -> Row:
    """Score ``df`` with the model and compute the given metrics."""
    return model.transform(df).agg(*metrics).collect()[0]


def fit_and_evaluate(
    estimator: Estimator,
    train_df: DataFrame,
    valid_df: DataFrame,
    metrics: Metrics,
    on_train: bool = False,
) -> EvaluationResult:
    """Fit the estimator on ``train_df`` and evaluate it on ``valid_df``."""
    require_rows(train_df)
    return _build_evaluation_result(
        estimator.fit(train_df), train_df, valid_df, metrics, on_train
    )


def compare_estimators(
    estimators: Mapping[Hashable, Estimator],
    train_df: DataFrame,
    valid_df: DataFrame,
    metrics: Metrics,
    on_train: bool = False,
) -> dict[Hashable, EvaluationResult]:
    """Evaluate several estimators on one split. Keying them by a hyperparameter's values gives a validation curve.

    On large datasets, tree estimators with the same binning params share one binned copy of the training data.
    """
    binned = _build_shared_bins(estimators, train_df)

    def evaluate_estimator(name: Hashable) -> EvaluationResult:
        if name in binned:
            return _build_evaluation_result(
                estimators[name].fit_without(binned[name], [NO_FOLD])[0],
                train_df,
                valid_df,
                metrics,
                on_train,
            )
        return fit_and_evaluate(estimators[name], train_df, valid_df, metrics, on_train)

    return dict(
        zip(
            estimators,
            parallel_map(train_df.sparkSession, evaluate_estimator, estimators),
            strict=True,
        )
    )


def cross_validate(
    estimators: Mapping[Hashable, Estimator],
    df: DataFrame,
    metrics: Metrics,
    on_train: bool = False,
    n_folds: int = DEFAULT_NUM_FOLDS,
) -> dict[Hashable, list[EvaluationResult]]:
    """Evaluate each estimator on every fold, after fitting it on the other folds."""
    splits = [
        (df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold))
        for fold in range(n_folds)
    ]
    tree_models = fit_trees_by_fold(estimators, df, range(n_folds))

    def evaluate_fold(name: Hashable, fold: int) -> EvaluationResult:
        if name in tree_models:
            return _build_evaluation_result(
                tree_models[name][fold], *splits[fold], metrics, on_train
            )
        return fit_and_evaluate(
            estimators[name].copy(), *splits[fold], metrics, on_train
        )

    return for_each_fold(df, evaluate_fold, list(estimators), range(n_folds))


def learning_curve(
    estimator: Estimator,
    df: DataFrame,
    key: str,
    fractions: Sequence[float],
    metrics: Metrics,
    n_folds: int = DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> dict[float, list[EvaluationResult]]:
    """Cross-validate on nested random samples of the training folds, one per fraction."""
    random_value = deterministic_uniform(key, "learning curve", seed)
    cutoffs = exact_quantiles(
        df, random_value, {f"cut_{i}": fraction for i, fraction in enumerate(fractions)}
    ).first()
    cutoff_by_fraction = dict(zip(fractions, cutoffs, strict=True))

    def evaluate_fold(fraction: float, fold: int) -> EvaluationResult:
        in_fold = F.col("fold") == fold
        train_df = df.filter(
            ~in_fold & (random_value <= F.lit(cutoff_by_fraction[fraction]))
        )
        return fit_and_evaluate(
            estimator.copy(), train_df, df.filter(in_fold), metrics, on_train=True
        )

    return for_each_fold(df, evaluate_fold, fractions, range(n_folds))


def predict_out_of_fold(
    estimators: Mapping[str, Estimator],
    df: DataFrame,
    n_folds: int = DEFAULT_NUM_FOLDS,
    refit: bool = True,
) -> tuple[DataFrame, dict[str, Transformer]]:
    """Add an out-of-fold score column for each estimator, named after its key in ``estimators``.

    With ``refit`` each estimator is also fitted on all rows, and those models are returned as well.
    """

    def fit_fold(name: str, holdout_fold: int) -> Transformer:
        train_df = df.filter(F.col("fold") != holdout_fold)
        require_rows(train_df)
        return estimators[name].copy().fit(train_df)

    def fit_all(names: Sequence[str]) -> dict[str, list[Transformer]]:
        # Fold ``n_folds`` is empty, so holding it out fits on all rows.
        binned_models = fit_trees_by_fold(
            {name: estimators[name] for name in names}, df, range(n_folds + refit)
        )
        return binned_models | for_each_fold(
            df,
            fit_fold,
            [name for name in names if name not in binned_models],
            range(n_folds + refit),
        )

    # Tree fits mostly wait on many short passes, so run the other fits concurrently to use the idle time.
    name_groups = [
        [name for name in estimators if can_use_bins(estimators[name]) == is_tree]
        for is_tree in (True, False)
    ]
    tree_models, other_models = parallel_map(df.sparkSession, fit_all, name_groups)
    models = tree_models | other_models

    def score_fold(fold: int) -> DataFrame:
        fold_df = df.filter(F.col("fold") == fold)
        for name in estimators:
            fold_df = with_score(fold_df, models[name][fold], name)
        return checkpoint(fold_df)

    scored_df = reduce(
        DataFrame.unionByName, parallel_map(df.sparkSession, score_fold, range(n_folds))
    )
    return scored_df, {name: models[name][n_folds] for name in estimators if refit}


def fit_trees_by_fold(
    estimators: Mapping[Hashable, Estimator], df: DataFrame, folds: range
) -> dict[Hashable, list[Transformer]]:
    """Fit one model per held-out fold for each tree estimator, if the dataset is large. Other estimators are omitted.

    The rows are binned once, using only their features, and all folds of an estimator share the same passes.
    """
    spark = df.sparkSession
    binned = _build_shared_bins(
        estimators, df.filter(F.col("fold").isNotNull()), F.col("fold")
    )
    if binned:
        parallel_map(
            spark, require_rows, [df.filter(F.col("fold") != fold) for fold in folds]
        )
    models = parallel_map(
        spark, lambda name: estimators[name].fit_without(binned[name], folds), binned
    )
    return dict(zip(binned, models, strict=True))


def for_each_fold(
    df: DataFrame, func: Callable, names: Sequence[Hashable], folds: range
) -> dict[Hashable, list]:
    """Run ``func(name, fold)`` concurrently for every pair and return the results by name, in fold order."""
    results = iter(
        parallel_map(df.sparkSession, lambda task: func(*task), product(names, folds))
    )
    return {name: [next(results) for _ in folds] for name in names}


def _build_shared_bins(
    estimators: Mapping[Hashable, Estimator], df: DataFrame, fold: Column | None = None
) -> dict[Hashable, BinnedDataset]:
    """Return a binned dataset for each estimator that benefits, shared by those with equal ``maxBins`` and ``seed``."""
    groups = {}
    for name, estimator in estimators.items():
        if can_use_bins(estimator):
            groups.setdefault((estimator.getMaxBins(), estimator.getSeed()), {})[
                name
            ] = estimator
    datasets = parallel_map(
        df.sparkSession,
        lambda group: bin_rows_if_supported(list(group.values()), df, fold),
        groups.values(),
    )
    return {
        name: binned
        for names, binned in zip(groups.values(), datasets, strict=True)
        if binned
        for name in names
    }


def _build_evaluation_result(
    model: Transformer,
    train_df: DataFrame,
    valid_df: DataFrame,
    metrics: Metrics,
    on_train: bool,
) -> EvaluationResult:
    return EvaluationResult(
        model,
        evaluate_model(model, valid_df, metrics),
        evaluate_model(model, train_df, metrics) if on_train else None,
    )
