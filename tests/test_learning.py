"""Test preprocessing, estimators, ensembles, validation and hyperparameter search on small synthetic datasets."""

import functools
import math
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablewright.operators.learning import estimators
from tablewright.operators.learning.depth_curve import tree_depth_curve
from tablewright.operators.learning.examples import (
    get_holdout_split,
    repartition_for_training,
    get_train_split,
)
from tablewright.operators.learning.preparation import (
    PreprocessorModel,
    PreprocessingEstimator,
    fit_preparation,
)
from tablewright.operators.learning.validation import (
    compare_estimators,
    predict_out_of_fold,
    regressor_metrics,
)
from tablewright.operators.splits import stratified_split
from tablewright.runtime import create_local_df
from tests import brute
from tests.support import assert_rows_equal, local, make_points_df


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(11)
    rows = [
        (i, a, b, math.sin(3 * a) + b * b + 0.1 * noise)
        for i, (a, b, noise) in enumerate(rng.normal(size=(400, 3)).tolist())
    ]
    split_df = stratified_split(
        create_local_df(spark, rows, "id int, a double, b double, label double"),
        "id",
        None,
        0.25,
    )
    return repartition_for_training(
        PreprocessorModel.plain(["a", "b"]).transform(split_df), ["id"]
    )


def predictions(model, df):
    return local(model.transform(df).select("id", "prediction"), "id").prediction


def make_correlated_classes(spark):
    """Build classification data from products of skewed features, so collinear that a fit needs hundreds of iterations."""
    rng = np.random.default_rng(5)
    base_features = rng.random((500, 7)) ** rng.integers(1, 9, 7)
    features = np.column_stack(
        [
            base_features,
            (base_features[:, :, None] * base_features[:, None]).reshape(500, -1),
            np.ones(500),
        ]
    )
    labels = (
        rng.logistic(size=500) < 6 * base_features[:, 0] - 5 * base_features[:, 1]
    ) * 1.0
    points_df, cols = make_points_df(spark, np.column_stack([features, labels]))
    train_df = (
        PreprocessorModel.plain(cols[:-1])
        .transform(points_df)
        .select("features", F.col(cols[-1]).alias("label"))
    )
    return train_df.coalesce(1), brute.with_intercept(features), labels


def test_logistic_fit_matches_newtons_method_or_raises_convergence_error(spark):
    train_df, design, labels = make_correlated_classes(spark)
    weights = np.zeros(design.shape[1])
    penalty = np.diag([0] + [1 / 50] * (design.shape[1] - 1))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    model = estimators.Logistic(c=50, tolerance=1e-7).fit(train_df)
    assert (
        np.abs(
            local(estimators.with_score(train_df, model).select("score")).score
            - probabilities
        ).max()
        < 1e-4
    )
    with pytest.raises(estimators.ConvergenceError, match="tolerance"):
        estimators.Logistic(c=50, iterations=5).fit(train_df)


def test_l1_logistic_fit_satisfies_kkt_conditions(spark):
    train_df, design, labels = make_correlated_classes(spark)
    model = estimators.Logistic("l1", tolerance=1e-5).fit(train_df)
    weights = model.coefficients.toArray()
    gradient = design[:, 1:].T @ (
        labels - 1 / (1 + np.exp(-design @ [model.intercept, *weights]))
    )
    assert 0 < np.count_nonzero(weights) < 30 and np.abs(gradient).max() < 1.01
    assert gradient[weights != 0] == pytest.approx(
        np.sign(weights[weights != 0]), abs=0.01
    )


def test_preprocessor_uses_training_statistics_after_save_and_load(spark, tmp_path):
    schema = "`x.1` double, twin double, noise double, kind string, label double"
    train_rows = [
        (0.0, 1.0, 1.0, "a'b", 0.0),
        (2.0, 5.0, 0.0, "a'b", 1.0),
        (None, 5.0, 0.0, "c", 2.0),
        (8.0, 17.0, 1.0, "c", 3.0),
    ]
    preprocessor = fit_preparation(
        create_local_df(spark, train_rows, schema),
        ["x.1", "twin", "noise"],
        ["kind"],
        "minmax",
        keep_best=2,
    )
    PipelineModel([preprocessor]).save(str(tmp_path / "model"))

    unseen_df = create_local_df(
        spark,
        [(16.0, 0.0, 0.0, "a'b", None), (math.nan, None, None, "new", None)],
        schema,
    )
    transformed_df = PipelineModel.load(str(tmp_path / "model")).transform(unseen_df)
    assert preprocessor.names() == ["x.1", "kind_a'b"]
    assert [list(row.features) for row in transformed_df.collect()] == [
        [2, 1],
        [0.25, 0],
    ]


def test_signal_in_rare_category_is_learned_and_saved(spark, tmp_path):
    categories = [
        f"kind {rank}"
        for rank in range(1, 301)
        for _ in range(4 if rank < 250 else 3 if rank == 250 else 2)
    ]
    df = create_local_df(
        spark,
        [(x, 5.0 * (x == "kind 250")) for x in [*categories, "", None]],
        "kind string, label double",
    )
    PreprocessingEstimator(
        estimators.Ridge(alpha=1e-6), numeric=[], categorical=["kind"]
    ).fit(df).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    scored_pdf = local(model.transform(df).select("label", "prediction"))
    assert len(model.stages[0].names()) == 301 and np.allclose(
        scored_pdf.prediction, scored_pdf.label, atol=1e-4
    )


def test_feature_selection_from_counts_matches_full_correlation_matrix(spark):
    rng = np.random.default_rng(3)
    city = rng.zipf(1.3, 600) % 40
    pdf = pd.DataFrame(
        {
            "a": (city == 2) + rng.normal(0, 0.1, 600),
            "b": rng.normal(size=600),
            "flat": 1.0,
        }
    )
    pdf = pdf.assign(
        land=(city // 2).astype(str),
        city=city.astype(str),
        flag=rng.choice(["n", "y"], 600),
    )
    one_hot_pdf = pd.get_dummies(pdf).astype(float)
    label = np.sin(city) + pdf.b
    abs_corr, retained_cols = one_hot_pdf.corr().abs().fillna(0), []
    for name in one_hot_pdf:
        retained_cols += (
            [] if (abs_corr.loc[name, retained_cols] > 0.75).any() else [name]
        )
    top_cols = (
        one_hot_pdf[retained_cols]
        .drop(columns="flat")
        .corrwith(label)
        .abs()
        .nlargest(12)
        .index
    )

    df = spark.createDataFrame(pdf.assign(label=label))
    for keep_best, expected in (
        (None, retained_cols),
        (12, [name for name in retained_cols if name in top_cols]),
    ):
        preprocessor = fit_preparation(
            df, ["a", "b", "flat"], ["land", "city", "flag"], None, keep_best, 0.75
        )
        assert preprocessor.names() == expected


def test_feature_selection_does_not_collect_dropped_categories(
    spark, monkeypatch, as_if_large
):
    key = F.when(F.col("id") >= 4970, 9999).otherwise(F.col("id"))
    train_df = spark.range(5000).select(
        key.alias("key"),
        (-key).alias("twin"),
        (key == 9999).cast("double").alias("label"),
    )
    original_collect = type(train_df).collect
    row_counts = []

    def collect_spy(df):
        rows = original_collect(df)
        row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(type(train_df), "collect", collect_spy)
    assert fit_preparation(train_df, [], ["key", "twin"], keep_best=3).names() == [
        "key_0",
        "key_1",
        "key_9999",
    ]
    assert max(row_counts) <= 3


def test_collinearity_filter_ignores_already_dropped_features(spark):
    overlapping_cols = {
        name: F.when(F.col("id").between(15 * n, 15 * n + 99), "x")
        for n, name in enumerate("abcd")
    }
    df = spark.range(1000).withColumns(overlapping_cols)
    assert fit_preparation(
        df, [], list(overlapping_cols), collinear_above=0.75
    ).names() == ["a_x", "c_x"]


def test_boosting_scales_residual_fits_by_learning_rate(examples):
    first_tree = estimators.tree_regressor(2).fit(examples)
    residuals_df = estimators.with_score(examples, first_tree).withColumn(
        "label", F.col("label") - F.col("score")
    )
    expected = predictions(first_tree, examples) + 0.3 * predictions(
        estimators.tree_regressor(2).fit(residuals_df), examples
    )
    assert np.allclose(
        predictions(
            estimators.boosted_regressor(2, 2, rate=0.3).fit(examples), examples
        ),
        expected,
    )


def test_log_target_predicts_on_original_scale(examples):
    df = examples.withColumn("label", F.expm1(1 + F.col("a") / 2))
    model = estimators.LogTargetRegressor(estimators.Ridge(alpha=0.0), offset=1).fit(df)
    assert np.allclose(
        predictions(model, df), local(df.select("id", "label"), "id").label
    )


def test_depth_curve_matches_separate_fit_per_depth(examples):
    trees = {depth: estimators.tree_regressor(depth) for depth in (1, 4, 9)}
    results = compare_estimators(
        trees,
        get_train_split(examples),
        get_holdout_split(examples),
        regressor_metrics(),
        on_train=True,
    )
    expected = [
        (depth, split, metrics.rmse)
        for depth, result in results.items()
        for split, metrics in (("train", result.train), ("test", result.valid))
    ]
    assert_rows_equal(tree_depth_curve(examples, list(trees)), expected)


def test_out_of_fold_predictions_do_not_leak_held_out_fold(examples):
    train_df = get_train_split(examples)
    scored_df, models = predict_out_of_fold(
        {"mean": estimators.tree_regressor(0)}, train_df
    )
    pdf = local(train_df.select("id", "fold", "label"))
    assert_rows_equal(
        scored_df.select("id", "mean"),
        [
            (row_id, pdf.label[pdf.fold != fold].mean())
            for row_id, fold, _ in pdf.values
        ],
    )
    assert np.allclose(predictions(models["mean"], train_df), pdf.label.mean())
