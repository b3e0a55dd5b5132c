"""Campaign response classification with imbalanced classes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import flag, named, numeric_columns, text_columns
from tablewright.functions.numbers import DEFAULT_SEED, all_finite
from tablewright.operators.learning.estimators import (
    forest_classifier,
    tree_classifier,
    with_score,
)
from tablewright.operators.learning.examples import (
    FEATURES_COL,
    LABEL_COL,
    binary_label,
    get_holdout_split,
    repartition_for_training,
    get_train_split,
)
from tablewright.operators.learning.imbalance import ClassWeightedEstimator, smote
from tablewright.operators.learning.preparation import fit_preparation
from tablewright.operators.learning.validation import (
    EvaluationResult,
    classifier_metrics,
    cross_validate,
    learning_curve,
    predict_out_of_fold,
)
from tablewright.operators.metrics import best_threshold, binary_metrics
from tablewright.operators.neighbours import nearest_neighbours, neighbour_vote
from tablewright.operators.splits import DEFAULT_NUM_FOLDS, stratified_split
from tablewright.plans.shoppers.profile import read_shoppers
from tablewright.runtime import checkpoint, create_local_df
from tablewright.shortage import empty_on_insufficient_data
from tablewright.sources.outputs import OutputStore

THRESHOLD_SCHEMA = "shopper_id bigint, response int, split string, fold int, score double, threshold double, predicted int"
CROSS_VALIDATION_SCHEMA = """
    weighting string, fold int, n_rows bigint, n_valid bigint, n_valid_positive bigint, positive_weight double,
    train_f1 double, valid_f1 double, valid_recall double"""
LEARNING_CURVE_SCHEMA = "train_fraction double, n_rows bigint, mean_train_rows double, mean_train_f1 double, mean_valid_f1 double"
OVERSAMPLING_SCHEMA = """
    synthetic_number bigint, response int, base_id bigint, neighbour_id bigint, fraction double,
    income double, recency double, mnt_wines double"""


@empty_on_insufficient_data(THRESHOLD_SCHEMA)
def shopper_response_threshold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict responses with a random forest, tuning the decision threshold on out-of-fold scores.

    Writes ``predictions`` and ``validation`` (holdout metrics at the tuned threshold and at 0.5).
    """
    outputs = OutputStore.of(spark, out_dir, "shopper_response_threshold")
    responded = F.col("response") == 1
    shoppers = _read_labelled_shoppers(spark, data_dir).withColumn(
        "dt_customer", F.unix_date("dt_customer")
    )
    examples = _build_examples(shoppers, text_columns(shoppers), valid_share=0.2)
    forest = forest_classifier(200, max_depth=7, min_leaf=5)
    oof_scores, models = predict_out_of_fold(
        {"score": forest}, get_train_split(examples)
    )
    threshold = best_threshold(oof_scores, responded, "score")
    if threshold is None:
        threshold = oof_scores.agg(F.min("score")).first()[0]

    scored = oof_scores.unionByName(
        with_score(get_holdout_split(examples), models["score"])
    ).drop(FEATURES_COL, LABEL_COL)
    classified = scored.withColumns(
        {"threshold": F.lit(threshold), "predicted": flag(F.col("score") >= threshold)}
    )
    predictions = outputs.write("predictions", classified)
    holdout_by_threshold = get_holdout_split(predictions).withColumn(
        "threshold", F.explode(F.lit(sorted({0.5, threshold})))
    )
    metrics = binary_metrics(responded, F.col("score") >= F.col("threshold"))
    outputs.write(
        "validation", holdout_by_threshold.groupBy("threshold").agg(*named(metrics))
    )
    return predictions


@empty_on_insufficient_data(CROSS_VALIDATION_SCHEMA)
def shopper_weighted_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a decision tree with and without class weights to measure their effect on recall."""
    candidates = {
        "none": _build_response_tree(),
        "balanced": ClassWeightedEstimator(_build_response_tree()),
    }
    results = cross_validate(
        candidates,
        _build_examples(_read_labelled_shoppers(spark, data_dir)),
        classifier_metrics(),
        on_train=True,
    )

    def build_row(weighting: str, fold: int, evaluation: EvaluationResult) -> tuple:
        train, valid = evaluation.train, evaluation.valid
        balanced_weight = (
            train.n / (2 * (train.tp + train.fn)) if train.tp + train.fn else None
        )
        positive_weight = balanced_weight if weighting == "balanced" else 1.0
        counts = (train.n + valid.n, valid.n, valid.tp + valid.fn)
        return (
            weighting,
            fold,
            *counts,
            positive_weight,
            train.f1,
            valid.f1,
            valid.recall,
        )

    rows = [
        build_row(name, fold, result)
        for name, folds in results.items()
        for fold, result in enumerate(folds)
    ]
    return create_local_df(spark, rows, CROSS_VALIDATION_SCHEMA)


@empty_on_insufficient_data(LEARNING_CURVE_SCHEMA)
def shopper_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    fractions: Sequence[float] = (0.1, 0.325, 0.55, 0.775, 1.0),
) -> DataFrame:
    """Compute the class-weighted decision tree's mean training and validation F1 at each training set size."""
    examples = _build_examples(_read_labelled_shoppers(spark, data_dir))
    curve = learning_curve(
        ClassWeightedEstimator(_build_response_tree()),
        examples,
        "shopper_id",
        fractions,
        classifier_metrics(),
    )
    n_rows = examples.count()
    points = []
    for fraction, folds in curve.items():
        means = np.mean(
            [(fold.train.n, fold.train.f1, fold.valid.f1) for fold in folds], axis=0
        )
        points.append((float(fraction), n_rows, *means.tolist()))
    return create_local_df(spark, points, LEARNING_CURVE_SCHEMA)


def shopper_nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    features: Sequence[str] = ("recency", "mnt_wines", "mnt_meat"),
) -> DataFrame:
    """Predict each customer's response by majority vote of its k nearest neighbours, excluding itself."""
    shoppers = (
        _read_labelled_shoppers(spark, data_dir)
        .filter(all_finite(features))
        .select("shopper_id", "response", *features)
    )
    neighbours = nearest_neighbours(
        shoppers, "shopper_id", features, k, carry=["response"]
    )
    votes = neighbours.filter(F.size("neighbours") == k).select(
        "shopper_id",
        F.get("neighbours", 0)["shopper_id"].alias("nearest_id"),
        F.get("neighbours", 2)["distance"].alias("third_distance"),
        neighbour_vote("response", 1).alias("uniform_probability"),
        neighbour_vote("response", 1, by_distance=True).alias("weighted_probability"),
    )
    return votes.withColumn("predicted", flag(F.col("uniform_probability") > 0.5))


@empty_on_insufficient_data(OVERSAMPLING_SCHEMA)
def shopper_minority_oversampling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the response classes by oversampling the minority with SMOTE, and return the synthetic rows.

    Writes ``balanced``, the real and synthetic rows tagged with an ``origin`` column.
    """
    features = ["income", "recency", "mnt_wines"]
    real = (
        _read_labelled_shoppers(spark, data_dir)
        .filter(all_finite(features))
        .select("shopper_id", "response", *features)
    )
    synthetic = smote(real, "shopper_id", features, "response", seed=seed)
    tagged_dfs = [
        df.withColumn("origin", F.lit(origin))
        for origin, df in (("real", real), ("synthetic", synthetic))
    ]
    outputs = OutputStore.of(spark, out_dir, "shopper_minority_oversampling")
    balanced = outputs.write(
        "balanced", DataFrame.unionByName(*tagged_dfs, allowMissingColumns=True)
    )
    return balanced.filter(F.col("origin") == "synthetic").select(*synthetic.columns)


def _read_labelled_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shoppers(spark, data_dir).filter(F.col("response").isin(0, 1))


def _build_response_tree() -> Estimator:
    return tree_classifier(max_depth=7, min_leaf=5)


def _build_examples(
    shoppers: DataFrame, categorical_cols: Sequence[str] = (), valid_share: float = 0
) -> DataFrame:
    """Build examples with stratified splits and folds, using the numeric and given categorical columns as features."""
    numeric_cols = numeric_columns(shoppers, without=["shopper_id", "response"])
    split_df = checkpoint(
        stratified_split(shoppers, "shopper_id", "response", valid_share, "valid")
    )
    preprocessed = fit_preparation(
        get_train_split(split_df), numeric_cols, categorical_cols
    ).transform(split_df)
    label = binary_label(F.col("response") == 1)
    return repartition_for_training(
        preprocessed.select(
            "shopper_id", "response", "split", "fold", FEATURES_COL, label
        ),
        ["shopper_id"],
        DEFAULT_NUM_FOLDS,
    )
