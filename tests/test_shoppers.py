"""Tests for customer jobs with no SQL equivalent, using reference implementations and holdout metrics."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tablewright.plans import shoppers
from tablewright.plans.shoppers.profile import AMOUNT_COLUMNS
from tablewright.plans.shoppers.spending import WINE_FEATURES
from tests import brute
from tests.support import (
    assert_rows_equal,
    uses_fitted_job,
    read_pandas,
    local,
    write_table,
)


def read_customers(data_dir, *required_cols):
    return (
        read_pandas(data_dir, "shoppers")
        .set_index("shopper_id")
        .sort_index()
        .dropna(subset=list(required_cols))
    )


def read_wine_customers(data_dir):
    return read_customers(data_dir, *WINE_FEATURES, "mnt_wines")


def test_spending_anova(spark, data_dir):
    expected = []
    for feature in ["income", *AMOUNT_COLUMNS]:
        customers = read_customers(data_dir, "education", feature)
        f, p = brute.anova(customers[feature], customers.education)
        expected.append(
            (feature, len(customers), customers.education.nunique(), f, p, p < 0.05)
        )
    assert_rows_equal(shoppers.shopper_spending_anova(spark, data_dir), expected)


def test_linear_fit(spark, data_dir):
    customers = read_wine_customers(data_dir)
    x = brute.with_intercept(customers[WINE_FEATURES])
    y = customers.mnt_wines
    weights = np.linalg.lstsq(x, y)[0]
    metrics = (
        len(customers),
        brute.r_squared(y, x @ weights),
        (y - x @ weights).abs().mean(),
    )
    expected = [
        (term, weight, *metrics)
        for term, weight in zip(["intercept", *WINE_FEATURES], weights, strict=True)
    ]
    assert_rows_equal(shoppers.shopper_linear_fit(spark, data_dir), expected)


@pytest.mark.parametrize(
    "teenhome", [lambda i: 1, lambda i: 2 - i % 3], ids=["constant", "dependent"]
)
def test_rank_deficient_fit_returns_no_rows(spark, tmp_path, teenhome):
    rng = np.random.default_rng(3)
    rows = [
        {name: int(rng.integers(99)) for name in [*WINE_FEATURES, "mnt_wines"]}
        for _ in range(30)
    ]
    rows = [
        {**row, "shopper_id": i, "kidhome": i % 3, "teenhome": teenhome(i)}
        for i, row in enumerate(rows)
    ]
    data_dir = write_table(tmp_path, "shoppers", rows)
    assert shoppers.shopper_linear_fit(spark, data_dir).isEmpty()
    assert shoppers.shopper_feature_elimination(spark, data_dir).isEmpty()


def test_feature_elimination(spark, data_dir):
    customers = read_wine_customers(data_dir)
    remaining = list(WINE_FEATURES)
    expected = []
    for step in (1, 2, 3, None):
        weights = pd.Series(
            np.linalg.lstsq(
                brute.with_intercept(customers[remaining]), customers.mnt_wines
            )[0][1:],
            remaining,
        )
        step_weights = weights[[weights.abs().idxmin()]] if step else weights
        expected += [
            (feature, step, not step, weight, len(customers))
            for feature, weight in step_weights.items()
        ]
        remaining.remove(step_weights.index[0])
    assert_rows_equal(shoppers.shopper_feature_elimination(spark, data_dir), expected)


def test_ridge_leave_one_out_matches_brute_force_refitting(spark, data_dir, tmp_path):
    customers = read_wine_customers(data_dir)
    x = brute.with_intercept(brute.min_max_scale(customers[WINE_FEATURES]))
    y = customers.mnt_wines.to_numpy()

    def fit(alpha, holdout_index=-1):
        mask = np.arange(len(y)) != holdout_index
        return np.linalg.solve(
            x[mask].T @ x[mask] + np.diag([0] + [alpha] * 6), x[mask].T @ y[mask]
        )

    loo_mse = {
        alpha: np.mean([(y[i] - x[i] @ fit(alpha, i)) ** 2 for i in range(len(y))])
        for alpha in (0.1, 1.0, 10.0)
    }
    best_alpha = min(loo_mse, key=loo_mse.get)
    expected = [
        (
            alpha,
            len(y),
            ((y - x @ fit(alpha)) ** 2).mean(),
            loo_mse[alpha],
            alpha == best_alpha,
        )
        for alpha in loo_mse
    ]
    assert_rows_equal(
        shoppers.shopper_ridge_leave_one_out(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/coefficients"),
        zip(["intercept", *WINE_FEATURES], fit(best_alpha), strict=True),
    )


def test_lasso_satisfies_optimality_conditions(spark, data_dir):
    customers = read_wine_customers(data_dir)
    actual = local(shoppers.shopper_lasso_fit(spark, data_dir), "term")
    scaled = pd.DataFrame(
        brute.min_max_scale(customers[WINE_FEATURES]), columns=WINE_FEATURES
    )
    weights = actual.coefficient.drop("intercept")
    x = np.column_stack([scaled.eval(term) for term in weights.index])
    residuals = (
        customers.mnt_wines.to_numpy()
        - x @ weights.to_numpy()
        - actual.coefficient["intercept"]
    )
    assert len(actual) == 28 and (weights == 0).any() and abs(residuals.mean()) < 1e-3
    assert actual.objective.iloc[0] == pytest.approx(
        (residuals**2).mean() / 2 + weights.abs().sum()
    )
    assert (
        np.abs(x.T @ residuals / len(x) - np.sign(weights)) <= (weights == 0) + 1e-3
    ).all()


def test_spend_model_matches_closed_form_ridge(spark, sample_dir, tmp_path):
    numeric_cols = ["income", "kidhome", "teenhome", "num_store_purchases"]
    customers = read_customers(sample_dir, *AMOUNT_COLUMNS, *numeric_cols, "education")
    customers = customers.assign(spent=customers[AMOUNT_COLUMNS].sum(axis=1)).query(
        "spent > 0 and income >= 0"
    )
    for name in ("spent", "income"):
        log_values = np.log1p(customers[name])
        customers = customers[
            (log_values - log_values.mean()).abs() <= 3 * log_values.std()
        ]
    actual = local(
        shoppers.shopper_spend_model(spark, sample_dir, str(tmp_path)), "shopper_id"
    )
    assert actual.index.equals(customers.index)

    encoded = pd.get_dummies(customers[[*numeric_cols, "education"]]).astype(float)
    is_train = (actual.split == "train").to_numpy()
    scaled = brute.with_intercept(
        (encoded - encoded[is_train].min())
        / (encoded[is_train].max() - encoded[is_train].min())
    )
    x = np.column_stack(
        [
            scaled[:, i] * scaled[:, j]
            for i in range(scaled.shape[1])
            for j in range(i + 1)
        ]
    )
    penalty = np.diag([0] + [0.01] * (x.shape[1] - 1))
    weights = np.linalg.solve(
        x[is_train].T @ x[is_train] + penalty,
        x[is_train].T @ np.log(customers.spent[is_train]),
    )
    assert np.allclose(actual.predicted_spent, np.exp(x @ weights), rtol=1e-6)
    r2 = brute.r_squared(actual.spent[~is_train], actual.predicted_spent[~is_train])
    metrics = local(spark.read.parquet(f"{tmp_path}/metrics"), "model", "split")
    assert (
        r2 > 0.65
        and metrics.r2["polynomial_ridge", "test"] == pytest.approx(r2)
        and len(metrics) == 4
    )


@uses_fitted_job(shoppers.shopper_adaboost)
def test_adaboost(sample_dir, fitted):
    result_df, _ = fitted
    actual = local(result_df, "shopper_id")
    train = actual.query("split == 'train'")
    test = actual.query("split == 'test'")
    assert (
        actual.index.equals(read_wine_customers(sample_dir).index)
        and 8 < actual.predicted.nunique() <= 80
    )
    assert actual.predicted.between(train.mnt_wines.min(), train.mnt_wines.max()).all()
    assert brute.r_squared(test.mnt_wines, test.predicted) > 0.5


@uses_fitted_job(shoppers.shopper_stacked_regression)
def test_stacked_predictions_do_not_depend_on_test_targets(
    spark, sample_dir, tmp_path, fitted
):
    result_df, _ = fitted
    actual = local(result_df, "shopper_id")
    test = actual.query("split == 'test'")
    assert brute.r_squared(test.mnt_wines, test.predicted) > 0.4
    assert (
        actual.fold.isna() == (actual.split == "test")
    ).all() and actual.fold.nunique() == 5

    modified = read_wine_customers(sample_dir)[[*WINE_FEATURES, "mnt_wines"]].copy()
    modified.loc[test.index, "mnt_wines"] = 0
    rerun_df = shoppers.shopper_stacked_regression(
        spark,
        write_table(tmp_path, "shoppers", modified.reset_index().to_dict("records")),
    )
    assert np.allclose(
        local(rerun_df, "shopper_id").filter(like="predict"),
        actual.filter(like="predict"),
    )


def test_nearest_neighbours(spark, data_dir):
    features = ["recency", "mnt_wines", "mnt_meat"]
    customers = read_customers(data_dir, *features).query("response in [0, 1]")
    expected = []
    distance_matrix = brute.pairwise_distances(
        customers[features], customers[features]
    ) + np.diag([math.inf] * len(customers))
    for shopper_id, distances in zip(customers.index, distance_matrix, strict=True):
        nearest = np.argsort(distances, kind="stable")[:3]
        votes = customers.response.to_numpy()[nearest]
        distances = distances[nearest]
        weighted_vote = np.average(
            votes, weights=distances == 0 if distances[0] == 0 else 1 / distances
        )
        expected.append(
            (
                shopper_id,
                int(customers.index[nearest[0]]),
                distances[2],
                votes.mean(),
                weighted_vote,
                int(votes.mean() > 0.5),
            )
        )
    assert_rows_equal(shoppers.shopper_nearest_neighbours(spark, data_dir), expected)


def test_oversampling(spark, data_dir, tmp_path):
    features = ["income", "recency", "mnt_wines"]
    customers = read_customers(data_dir, *features).query("response in [0, 1]")
    class_counts = customers.response.value_counts()
    minority = customers[customers.response == class_counts.idxmin()][features]
    actual = local(
        shoppers.shopper_minority_oversampling(spark, data_dir, str(tmp_path)),
        "synthetic_number",
    )
    assert actual.index.tolist() == list(
        range(1, class_counts.max() - class_counts.min() + 1)
    )

    base = minority.loc[actual.base_id].to_numpy()
    neighbour = minority.loc[actual.neighbour_id].to_numpy()
    assert (actual.base_id != actual.neighbour_id).all() and np.ptp(
        actual.base_id.value_counts()
    ) <= 1
    assert (
        np.linalg.norm(base - neighbour, axis=1)
        <= np.sort(brute.pairwise_distances(base, minority))[:, 5]
    ).all()
    assert np.allclose(
        actual[features], base + actual[["fraction"]].to_numpy() * (neighbour - base)
    )
    assert actual.fraction.between(
        0, 1
    ).all() and actual.fraction.mean() == pytest.approx(0.5, abs=0.1)
    assert (
        local(spark.read.parquet(f"{tmp_path}/balanced"))
        .response.value_counts()
        .tolist()
        == [class_counts.max()] * 2
    )
    assert local(
        shoppers.shopper_minority_oversampling(spark, data_dir), "synthetic_number"
    ).equals(actual)


@uses_fitted_job(shoppers.shopper_response_threshold)
def test_response_threshold_maximises_out_of_fold_f1(spark, sample_dir, fitted):
    result_df, out_dir = fitted
    actual = local(result_df)
    train = actual.query("split == 'train'")
    valid = actual.query("split == 'valid'")
    best_threshold = max(
        sorted(train.score),
        key=lambda threshold: brute.f1(train.response == 1, train.score >= threshold),
    )
    assert (
        set(actual.threshold) == {best_threshold}
        and (actual.predicted == (actual.score >= best_threshold)).all()
    )
    assert len(actual) == read_customers(sample_dir).response.isin([0, 1]).sum()
    reported_f1 = local(spark.read.parquet(f"{out_dir}/validation"), "threshold").f1
    assert reported_f1[best_threshold] == pytest.approx(
        brute.f1(valid.response == 1, valid.predicted == 1)
    )
    assert reported_f1[best_threshold] > max(0.4, reported_f1[0.5])


@uses_fitted_job(shoppers.shopper_weighted_cross_validation)
def test_class_weights_improve_recall(fitted):
    result_df, _ = fitted
    actual = local(result_df, "weighting", "fold")
    means = actual.groupby("weighting").mean()
    balanced = actual.loc["balanced"]
    assert (means.valid_f1 > 0.3).all() and means.valid_recall[
        "balanced"
    ] > means.valid_recall["none"]
    positives = balanced.n_valid_positive
    assert np.ptp(positives) <= 1 and set(actual.n_rows) == {balanced.n_valid.sum()}
    assert np.allclose(
        balanced.positive_weight,
        (balanced.n_rows - balanced.n_valid) / (2 * (positives.sum() - positives)),
    )


@uses_fitted_job(shoppers.shopper_learning_curve)
def test_generalisation_gap_shrinks_with_more_training_data(fitted):
    result_df, _ = fitted
    curve = local(result_df, "train_fraction")
    gap = curve.mean_train_f1 - curve.mean_valid_f1
    assert np.allclose(
        curve.mean_train_rows, 0.8 * curve.n_rows * curve.index, rtol=0.02
    )
    assert curve.mean_valid_f1[1.0] > 0.35 and gap[1.0] < gap[0.1]


@uses_fitted_job(shoppers.shopper_ridge_penalty_curve)
def test_each_fit_on_ridge_path_minimises_its_own_objective(sample_dir, fitted):
    actual = local(fitted[0], "alpha_number")
    assert np.allclose(actual.alpha, np.linspace(0.01, 10, 20))
    objectives = actual.train_sse.to_numpy() + np.outer(
        actual.alpha, actual.squared_weights
    )
    assert objectives.argmin(axis=1).tolist() == list(range(20))
    assert actual.index[actual.is_best].tolist() == [actual.test_mae.idxmin()]
    assert (
        actual.test_mae.min()
        < 0.35
        * read_pandas(sample_dir, "shoppers").filter(like="mnt_").sum(axis=1).mean()
    )


@uses_fitted_job(shoppers.shopper_preparation_search)
def test_preprocessing_is_tuned_and_refitted_per_fold(spark, sample_dir, fitted):
    actual = local(fitted[0], "centred", "n_trees", "fold")
    assert len(actual) == 30 and actual.income_scale.round(3).nunique() == 5
    assert (actual.loc[False].income_centre == 0).all() and (
        actual.loc[True].income_centre > 0
    ).all()
    assert np.allclose(actual.n_fit, 0.6 * actual.n_rows, atol=2)
    mean_r2 = actual.valid_r2.groupby(["centred", "n_trees"]).mean()
    assert actual.is_best.sum() == 5 and actual[
        actual.is_best
    ].valid_r2.mean() == pytest.approx(mean_r2.max())
    assert (
        actual.test_r2.notna() == actual.is_best
    ).all() and actual.test_r2.max() > 0.55
    scored_df = PipelineModel.load(f"{fitted[1]}/model").transform(
        spark.read.parquet(f"{sample_dir}/shoppers.parquet")
    )
    assert scored_df.corr("prediction", "mnt_wines") > 0.7
