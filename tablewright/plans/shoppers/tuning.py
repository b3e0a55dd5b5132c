"""Hyperparameter tuning for the spending models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.learning.estimators import (
    LogTargetRegressor,
    Ridge,
    get_linear_coefficients,
)
from tablewright.operators.learning.examples import (
    LABEL_COL,
    get_holdout_split,
    repartition_for_training,
    get_train_split,
)
from tablewright.operators.learning.pipeline_search import tune_forest_pipeline
from tablewright.operators.learning.preparation import FittedFeature
from tablewright.operators.learning.search import grid_candidates
from tablewright.operators.learning.spaces import Space
from tablewright.operators.learning.validation import (
    EvaluationResult,
    compare_estimators,
    regressor_metrics,
)
from tablewright.operators.splits import DEFAULT_NUM_FOLDS, stratified_split
from tablewright.plans.shoppers.spending import (
    WINE_FEATURES,
    build_spend_examples,
    read_wine_rows,
)
from tablewright.runtime import checkpoint, create_local_df
from tablewright.shortage import empty_on_insufficient_data
from tablewright.sources.outputs import OutputStore

PENALTIES = tuple(np.linspace(0.01, 10, 20).tolist())
# Ties go to the earlier candidate, so this order prefers fewer trees, then centred features.
PIPELINE_GRID = {"n_trees": (100, 200, 500), "centred": (True, False)}
# Deeper forests improve holdout R-squared by less than 0.001.
FOREST_DEPTH = 6

PENALTY_CURVE_SCHEMA = """
    alpha_number int, alpha double, n_rows bigint, train_sse double, squared_weights double, train_mae double,
    test_mae double, is_best boolean"""
PIPELINE_SEARCH_SCHEMA = """
    centred boolean, n_trees int, fold int, n_rows bigint, n_fit bigint, income_centre double, income_scale double,
    valid_r2 double, is_best boolean, test_r2 double, test_rmse double"""


@empty_on_insufficient_data(PENALTY_CURVE_SCHEMA)
def shopper_ridge_penalty_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    option: str = "alpha",
    values: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Compute the polynomial spend model's training and test error for each ridge penalty.

    Set ``option`` to ``degree`` to sweep the polynomial degree; the ``alpha`` column then holds those ``values``.
    ``train_sse`` is on the log scale used for fitting, while the MAE columns are in currency units.
    """
    examples = checkpoint(build_spend_examples(spark, data_dir))
    estimators = {
        value: LogTargetRegressor(Ridge(**{"alpha": 0.01, "degree": 2, option: value}))
        for value in values
    }
    metrics = [
        *regressor_metrics(),
        F.sum((F.log(LABEL_COL) - F.log("prediction")) ** 2).alias("log_sse"),
    ]
    results = compare_estimators(
        estimators,
        get_train_split(examples),
        get_holdout_split(examples),
        metrics,
        on_train=True,
    )
    best = min(results.values(), key=lambda result: result.valid.mae or 0.0)
    curve = [
        (index, float(value), result.train.n + result.valid.n, result.train.log_sse)
        + (
            float(np.square(get_linear_coefficients(result.model)).sum()),
            result.train.mae,
            result.valid.mae,
            result is best,
        )
        for index, (value, result) in enumerate(results.items(), start=1)
    ]
    return create_local_df(spark, curve, PENALTY_CURVE_SCHEMA)


@empty_on_insufficient_data(PIPELINE_SEARCH_SCHEMA)
def shopper_preparation_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Space = PIPELINE_GRID,
    forest_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Grid-search a scaling and random forest pipeline for wine spend, refitting both stages in each fold.

    ``grid`` may include any preprocessing or forest parameter. The best candidate is refitted on
    all folds, evaluated on a 25% holdout set, and saved as ``model``.
    """
    defaults = {
        "numeric": WINE_FEATURES,
        "scaling": "standard",
        "fill": "zero",
        "centred": True,
    }
    defaults |= {"n_trees": 100, "max_depth": forest_depth}
    examples = read_wine_rows(spark, data_dir).select(
        "shopper_id", *WINE_FEATURES, LABEL_COL
    )
    split_df = repartition_for_training(
        stratified_split(examples, "shopper_id", None, 0.25),
        ["shopper_id"],
        DEFAULT_NUM_FOLDS,
    )
    candidates = [defaults | params for params in grid_candidates(grid)]
    search = tune_forest_pipeline(candidates, split_df, regressor_metrics(), "r2")
    OutputStore.of(spark, out_dir, "shopper_preparation_search").save_model(
        "model", search.refit.model
    )

    test_metrics = search.refit.valid
    n_train = sum(result.valid.n for result in search.best.folds)
    rows = [
        (
            trial.parameters["centred"],
            trial.parameters["n_trees"],
            fold,
            n_train + test_metrics.n,
            n_train - result.valid.n,
        )
        + (*_get_income_scaling(result), result.valid.r2)
        + (
            (True, test_metrics.r2, test_metrics.rmse)
            if trial is search.best
            else (False, None, None)
        )
        for trial in search.candidates
        for fold, result in enumerate(trial.folds)
    ]
    return create_local_df(spark, rows, PIPELINE_SEARCH_SCHEMA)


def _get_income_scaling(result: EvaluationResult) -> tuple[float, float]:
    fitted_features = {
        feature.column: feature for feature in result.model.stages[0].features
    }
    income = fitted_features.get("income", FittedFeature("income"))
    return income.centre, income.spread
