"""Regression models for customers' total spend and wine spend."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import all_of, holds, named
from tablewright.functions.numbers import all_finite, clamp, finite_or_null
from tablewright.operators.cleaning import compute_sequential_sigma_bounds
from tablewright.operators.learning.ensembles import fit_adaboost, fit_stacked
from tablewright.operators.learning.estimators import (
    LogTargetRegressor,
    Ridge,
    forest_regressor,
    lasso,
    tree_regressor,
    with_score,
)
from tablewright.operators.learning.examples import (
    FEATURES_COL,
    LABEL_COL,
    get_holdout_split,
    repartition_for_training,
    get_train_split,
)
from tablewright.operators.learning.linear import (
    LinearFit,
    recursive_feature_elimination,
    polynomial_terms,
    ridge_leave_one_out,
    solve_linear,
)
from tablewright.operators.learning.preparation import (
    PreprocessorModel,
    fit_preparation,
)
from tablewright.operators.learning.validation import evaluate_model, regressor_metrics
from tablewright.operators.matrices import compute_moments
from tablewright.operators.metrics import regression_metrics, residual_profile
from tablewright.operators.splits import random_fold, random_holdout
from tablewright.plans.shoppers.profile import read_shoppers, total_spent
from tablewright.runtime import checkpoint, parallel_map, create_local_df
from tablewright.shortage import empty_on_insufficient_data
from tablewright.sources.outputs import OutputStore

WINE_SPEND_COLUMN = "mnt_wines"
WINE_FEATURES = [
    "income",
    "kidhome",
    "teenhome",
    "recency",
    "num_catalog_purchases",
    "num_store_purchases",
]
TEST_FRACTION = 0.33

LINEAR_SCHEMA = "term string, coefficient double, n bigint, r2 double, mae double"
ELIMINATION_SCHEMA = "feature string, dropped_in_round int, selected boolean, coefficient double, n bigint"
RIDGE_SCHEMA = (
    "alpha double, n bigint, train_mse double, loo_mse double, is_best boolean"
)
LASSO_SCHEMA = "term string, coefficient double, n bigint, objective double"
STACKED_SCHEMA = """
    shopper_id bigint, mnt_wines int, split string, fold int, ridge_prediction double, tree_prediction double,
    predicted double"""


def build_spend_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows and outliers, split randomly, and apply min-max scaling fitted on the training split."""
    numeric_cols = ["income", "kidhome", "teenhome", "num_store_purchases"]
    shoppers = read_shoppers(spark, data_dir).select(
        "shopper_id", *numeric_cols, "education", total_spent().alias("spent")
    )
    valid_rows = shoppers.dropna().filter(
        (F.col("spent") > 0) & (finite_or_null("income") >= 0)
    )
    log_cols = [F.log1p("spent"), F.log1p("income")]
    outlier_checks = zip(
        compute_sequential_sigma_bounds(valid_rows, log_cols), log_cols, strict=True
    )
    inliers = valid_rows.filter(
        all_of(~holds(bounds.excludes(value)) for bounds, value in outlier_checks)
    )
    examples = inliers.withColumns(
        {
            LABEL_COL: F.col("spent").cast("double"),
            "split": random_holdout("shopper_id", 0.2),
        }
    )
    examples = repartition_for_training(examples, ["shopper_id"])
    preprocessor = fit_preparation(
        get_train_split(examples), numeric_cols, ["education"], "minmax", fill="zero"
    )
    return preprocessor.transform(examples).select(
        "shopper_id", "spent", "split", FEATURES_COL, LABEL_COL
    )


def read_wine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers whose wine model features and target are all finite, with wine spend as the label."""
    complete_rows = read_shoppers(spark, data_dir).filter(
        all_finite([*WINE_FEATURES, WINE_SPEND_COLUMN])
    )
    return complete_rows.withColumn(LABEL_COL, F.col(WINE_SPEND_COLUMN).cast("double"))


@empty_on_insufficient_data(
    "shopper_id bigint, spent bigint, split string, predicted_spent double"
)
def shopper_spend_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict total spend with polynomial ridge regression on the log-transformed target, after removing outliers.

    Writes ``predictions``, plus ``metrics`` and ``residuals`` for both this model and a linear baseline.
    """
    examples = build_spend_examples(spark, data_dir)
    candidates = {
        "polynomial_ridge": LogTargetRegressor(Ridge(alpha=0.01, degree=2)),
        "linear": Ridge(alpha=0.0),
    }
    models = parallel_map(
        spark,
        lambda estimator: estimator.fit(get_train_split(examples)),
        candidates.values(),
    )
    for name, model in zip(candidates, models, strict=True):
        examples = with_score(examples, model, name)
    examples = checkpoint(examples.drop(FEATURES_COL))
    model_predictions = examples.unpivot(
        ["split", "spent"], list(candidates), "model", "predicted"
    )
    output_dfs = OutputStore.of(spark, out_dir, "shopper_spend_model").write_all(
        predictions=examples.select(
            "shopper_id",
            "spent",
            "split",
            F.col("polynomial_ridge").alias("predicted_spent"),
        ),
        metrics=regression_metrics(
            model_predictions, "spent", "predicted", ["model", "split"]
        ).drop("n_zero", "rmsle"),
        residuals=residual_profile(
            model_predictions, "spent", "predicted", ["model", "split"]
        ),
    )
    return output_dfs["predictions"]


@empty_on_insufficient_data(LINEAR_SCHEMA)
def shopper_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model of wine spend on unscaled features and return its coefficients and fit metrics."""
    shoppers = read_wine_rows(spark, data_dir)
    fit = solve_linear(compute_moments(shoppers, [*WINE_FEATURES, WINE_SPEND_COLUMN]))
    metrics = (
        regression_metrics(shoppers, WINE_SPEND_COLUMN, fit.predict(WINE_FEATURES))
        .select("n", "r2", "mae")
        .first()
    )
    return create_local_df(
        spark, [(*term, *metrics) for term in fit.terms(WINE_FEATURES)], LINEAR_SCHEMA
    )


@empty_on_insufficient_data(ELIMINATION_SCHEMA)
def shopper_feature_elimination(
    spark: SparkSession, data_dir: str, *, keep: int = 3
) -> DataFrame:
    """Select ``keep`` features for the wine spend model using recursive feature elimination."""
    moments = compute_moments(
        read_wine_rows(spark, data_dir), [*WINE_FEATURES, WINE_SPEND_COLUMN]
    )
    results = zip(
        WINE_FEATURES, recursive_feature_elimination(moments, keep), strict=True
    )
    rows = [
        (feature, drop_round, drop_round is None, coef, moments.n)
        for feature, (drop_round, coef) in results
    ]
    return create_local_df(spark, rows, ELIMINATION_SCHEMA)


@empty_on_insufficient_data(RIDGE_SCHEMA)
def shopper_ridge_leave_one_out(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alphas: Sequence[float] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Select the ridge penalty for the wine spend model by leave-one-out cross-validation over all customers.

    Writes the best model's ``coefficients``, which apply to features min-max scaled to [0, 1].
    """
    shoppers = read_wine_rows(spark, data_dir)
    columns = [*_min_max_scale_features(shoppers).values(), WINE_SPEND_COLUMN]
    moments = compute_moments(shoppers, columns)
    trials = ridge_leave_one_out(shoppers, columns, moments, sorted(map(float, alphas)))
    best = min(trials, key=lambda trial: trial.loo_mse)
    coefficients = create_local_df(
        spark, best.fit.terms(WINE_FEATURES), "term string, coefficient double"
    )
    OutputStore.of(spark, out_dir, "shopper_ridge_leave_one_out").write(
        "coefficients", coefficients
    )
    rows = [
        (trial.alpha, moments.n, trial.train_mse, trial.loo_mse, trial is best)
        for trial in trials
    ]
    return create_local_df(spark, rows, RIDGE_SCHEMA)


@empty_on_insufficient_data(LASSO_SCHEMA)
def shopper_lasso_fit(
    spark: SparkSession, data_dir: str, *, alpha: float = 1.0
) -> DataFrame:
    """Fit a sparse lasso model of wine spend on the scaled features and their squared and interaction terms."""
    shoppers = read_wine_rows(spark, data_dir)
    terms = polynomial_terms(_min_max_scale_features(shoppers))
    examples = PreprocessorModel.plain(list(terms)).transform(
        shoppers.select(*named(terms), LABEL_COL)
    )
    examples = checkpoint(examples.select(FEATURES_COL, LABEL_COL))
    model = lasso(alpha).fit(examples)
    fit = LinearFit.of(model)
    metrics = evaluate_model(model, examples, regressor_metrics())
    objective = metrics.mse / 2 + alpha * float(np.abs(fit.weights).sum())
    return create_local_df(
        spark,
        [(*term, metrics.n, objective) for term in fit.terms(list(terms))],
        LASSO_SCHEMA,
    )


@empty_on_insufficient_data(
    "shopper_id bigint, mnt_wines int, split string, predicted double"
)
def shopper_adaboost(
    spark: SparkSession, data_dir: str, *, most_trees: int = 10, max_depth: int = 3
) -> DataFrame:
    """Predict wine spend with an AdaBoost ensemble of up to ``most_trees`` shallow regression trees."""
    examples = _build_wine_examples(spark, data_dir)
    scored = fit_adaboost(get_train_split(examples), most_trees, max_depth).transform(
        examples
    )
    return scored.select(
        "shopper_id", WINE_SPEND_COLUMN, "split", _clip_to_training_range(examples)
    )


@empty_on_insufficient_data(STACKED_SCHEMA)
def shopper_stacked_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    tree_depth: int = 6,
    forest_depth: int = 6,
    min_leaf: int = 1,
) -> DataFrame:
    """Predict wine spend by stacking ridge and decision tree base models with a small random forest meta-model.

    Returns the predictions of all three models. The default depths gave the lowest holdout error.
    """
    examples = _build_wine_examples(spark, data_dir)
    base_estimators = {
        "ridge_prediction": Ridge(alpha=1.0),
        "tree_prediction": tree_regressor(tree_depth, min_leaf),
    }
    stack = fit_stacked(
        get_train_split(examples),
        base_estimators,
        forest_regressor(10, forest_depth, min_leaf),
    )
    test_df = get_holdout_split(examples)
    for name, model in stack.bases.items():
        test_df = with_score(test_df, model, name)
    scored = stack.top.transform(stack.out_of_fold.unionByName(test_df))
    return scored.select(
        "shopper_id",
        WINE_SPEND_COLUMN,
        "split",
        "fold",
        *base_estimators,
        _clip_to_training_range(examples),
    )


def _min_max_scale_features(df: DataFrame) -> dict[str, Column]:
    preprocessor = fit_preparation(df, WINE_FEATURES, scaling="minmax", fill="zero")
    return {feature.column: feature.value() for feature in preprocessor.features}


def _build_wine_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    preprocessed = PreprocessorModel.plain(WINE_FEATURES).transform(
        read_wine_rows(spark, data_dir)
    )
    split = random_holdout("shopper_id", TEST_FRACTION)
    split_cols = {
        "split": split,
        "fold": F.when(split == "train", random_fold("shopper_id")),
    }
    return repartition_for_training(
        preprocessed.select(
            "shopper_id", WINE_SPEND_COLUMN, FEATURES_COL, LABEL_COL, *named(split_cols)
        ),
        ["shopper_id"],
    )


def _clip_to_training_range(examples: DataFrame) -> Column:
    """Clip predictions to the training label range.

    Trees predict means of training labels, but floating-point rounding can push a mean above the maximum label.
    """
    return clamp(
        F.col("prediction"),
        *get_train_split(examples).agg(F.min(LABEL_COL), F.max(LABEL_COL)).first(),
    ).alias("predicted")
