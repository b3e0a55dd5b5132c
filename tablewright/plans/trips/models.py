"""Training and scoring of trip duration models.

The target is ``ln(1 + seconds)``, so its root mean squared error is the RMSLE of the duration. The
drop-off time is never used as a feature. Missing features are imputed rather than dropping the trip.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import holds
from tablewright.functions.numbers import all_finite
from tablewright.operators.cleaning import compute_fill_values
from tablewright.operators.clustering.kmeans import NearestCentre, fit_kmeans
from tablewright.operators.learning.depth_curve import tree_depth_curve
from tablewright.operators.learning.ensembles import fit_boosted_early_stop
from tablewright.operators.learning.estimators import (
    IMPORTANCES_SCHEMA,
    Ridge,
    boosted_regressor,
    feature_importances,
    forest_regressor,
    gradient_linear_regressor,
    tree_regressor,
)
from tablewright.operators.learning.examples import (
    FEATURES_COL,
    LABEL_COL,
    get_holdout_split,
    repartition_for_training,
    get_train_split,
)
from tablewright.operators.learning.linear import LinearFit
from tablewright.operators.learning.preparation import fit_preparation
from tablewright.operators.learning.validation import (
    compare_estimators,
    evaluate_model,
    regressor_metrics,
)
from tablewright.operators.metrics import median_absolute_error
from tablewright.operators.splits import random_holdout
from tablewright.plans.trips.features import (
    COORDINATE_COLUMNS,
    ROUTE_METRICS,
    WEATHER_METRICS,
    has_valid_duration,
    is_too_fast,
    log_duration,
    build_trip_features,
    read_hourly_weather,
    read_routed_trips,
    with_weather,
)
from tablewright.plans.trips.zones import GEO_CLUSTERS
from tablewright.runtime import checkpoint, parallel_map, create_local_df
from tablewright.shortage import TooFewRows, empty_on_insufficient_data
from tablewright.sources.delimited import write_delimited
from tablewright.sources.outputs import OutputStore

VALIDATION_FRACTION = 0.33
NUM_SELECTED_FEATURES = 25

NUMERIC_FEATURES = [
    "passenger_count",
    *COORDINATE_COLUMNS,
    "pickup_hour",
    "pickup_holiday",
    *ROUTE_METRICS,
    "haversine_km",
    "direction",
    *WEATHER_METRICS,
]
CATEGORICAL_FEATURES = [
    "vendor_id",
    "store_and_fwd_flag",
    "pickup_weekday",
    "geo_cluster",
    "weather_event",
]
BASIC_FEATURES = [*COORDINATE_COLUMNS, "pickup_hour", "pickup_weekday", *ROUTE_METRICS]

COMPARISON_SCHEMA = """
    model string, n_rows bigint, train_rmsle double, valid_rmsle double, valid_median_error double, is_best boolean"""
_CURVE_COLUMNS = (
    "n_rows bigint, train_rmsle double, valid_rmsle double, is_best boolean"
)
DEPTH_CURVE_SCHEMA = f"max_depth int, {_CURVE_COLUMNS}"
BOOSTING_CURVE_SCHEMA = f"round_number int, {_CURVE_COLUMNS}"
LINEAR_FIT_SCHEMA = "term string, coefficient double, n bigint, mse double"


def build_duration_booster() -> Estimator:
    """Build the gradient-boosted regressor used for the final predictions."""
    return boosted_regressor(100, max_depth=6, rate=0.5)


def build_duration_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with features and label. The speed check uses the median distance for trips without a route."""
    routed_trips = checkpoint(read_routed_trips(spark, data_dir))
    median_distance = F.lit(
        compute_fill_values(routed_trips, ["total_distance"], "median")[
            "total_distance"
        ]
    )
    valid_trips = routed_trips.filter(
        has_valid_duration()
        & ~holds(is_too_fast(F.coalesce("total_distance", median_distance)))
    )
    return checkpoint(
        _with_model_inputs(valid_trips, data_dir).withColumn(LABEL_COL, log_duration())
    )


def fit_duration_preprocessing(train_df: DataFrame) -> PipelineModel:
    """Fit the geographic clusters, followed by feature imputation, encoding, selection and scaling."""
    geolocated = train_df.filter(all_finite(COORDINATE_COLUMNS))
    centroids = (
        []
        if geolocated.isEmpty()
        else fit_kmeans(geolocated, COORDINATE_COLUMNS, [GEO_CLUSTERS])[
            GEO_CLUSTERS
        ].centres
    )
    cluster_assigner = NearestCentre(COORDINATE_COLUMNS, centroids, "geo_cluster")
    clustered = checkpoint(
        cluster_assigner.transform(train_df).select(
            *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL_COL
        )
    )
    preprocessor = fit_preparation(
        clustered,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        "minmax",
        NUM_SELECTED_FEATURES,
    )
    return PipelineModel([cluster_assigner, preprocessor])


@empty_on_insufficient_data(COMPARISON_SCHEMA)
def trip_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare five duration models on a held-out third of the trips and save the best.

    Writes the best ``model`` with its preprocessing stages, ``comparison`` and ``boosting_importances``.
    """
    outputs = OutputStore.of(spark, out_dir, "trip_duration_model")
    examples = _with_split(build_duration_examples(spark, data_dir))
    preprocessor = fit_duration_preprocessing(get_train_split(examples))
    dataset = repartition_for_training(
        preprocessor.transform(examples).select(
            "trip_id", "split", FEATURES_COL, LABEL_COL
        ),
        ["trip_id"],
    )
    candidates = {
        "linear": Ridge(alpha=0.0),
        "polynomial_ridge": Ridge(alpha=1.0, degree=2),
        "tree": tree_regressor(max_depth=12),
        "forest": forest_regressor(200, max_depth=12),
        "boosting": build_duration_booster(),
    }
    results = compare_estimators(
        candidates,
        get_train_split(dataset),
        get_holdout_split(dataset),
        regressor_metrics(),
        on_train=True,
    )
    best_name = min(results, key=lambda name: results[name].valid.rmse or 0.0)

    def build_comparison_row(name: str) -> tuple:
        model = results[name].model
        train_metrics = results[name].train
        valid_metrics = results[name].valid
        median_error_seconds = median_absolute_error(
            model.transform(get_holdout_split(dataset)),
            F.expm1(LABEL_COL),
            _prediction_to_seconds(),
        )
        return (
            name,
            train_metrics.n + valid_metrics.n,
            train_metrics.rmse,
            valid_metrics.rmse,
            median_error_seconds.first()[0],
            name == best_name,
        )

    outputs.save_model(
        "model", PipelineModel([*preprocessor.stages, results[best_name].model])
    )
    importances = feature_importances(
        spark, results["boosting"].model, preprocessor.stages[-1].names()
    )
    written = outputs.write_all(
        comparison=create_local_df(
            spark, parallel_map(spark, build_comparison_row, results), COMPARISON_SCHEMA
        ),
        boosting_importances=importances.filter(F.col("importance_rank") <= 10),
    )
    return written["comparison"]


@empty_on_insufficient_data(IMPORTANCES_SCHEMA)
def train_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the boosted model on all valid trips and return its feature importances.

    Writes the fitted pipeline, including preprocessing, as ``model``.
    """
    examples = build_duration_examples(spark, data_dir)
    preprocessor = fit_duration_preprocessing(examples)
    train_df = repartition_for_training(
        preprocessor.transform(examples).select("trip_id", FEATURES_COL, LABEL_COL),
        ["trip_id"],
    )
    model = build_duration_booster().fit(train_df)
    OutputStore.of(spark, out_dir, "train_duration_model").save_model(
        "model", PipelineModel([*preprocessor.stages, model])
    )
    return feature_importances(spark, model, preprocessor.stages[-1].names())


def score_pending_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, model_dir: str
) -> DataFrame:
    """Predict the duration in seconds of each unlabeled trip using a saved model, without refitting.

    Writes ``predictions``, and a CSV copy with a header as ``submission``.
    """
    outputs = OutputStore.of(spark, out_dir, "score_pending_trips")
    pending = _with_model_inputs(
        read_routed_trips(spark, data_dir).filter(F.col("trip_duration").isNull()),
        data_dir,
    )
    scored = (
        PipelineModel.load(model_dir)
        .transform(pending)
        .select("trip_id", _prediction_to_seconds().alias("predicted_duration"))
    )
    predictions = outputs.write("predictions", scored)
    write_delimited(predictions, outputs.path("submission"))
    return predictions


@empty_on_insufficient_data("trip_id string, predicted_duration double")
def trip_duration_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the boosted model, then reload it to score all trips with an unknown duration."""
    outputs = OutputStore.of(spark, out_dir, "trip_duration_submission")
    if train_duration_model(spark, data_dir, outputs.folder).isEmpty():
        raise TooFewRows("there is no model to predict with")
    return score_pending_trips(
        spark, data_dir, outputs.folder, model_dir=outputs.path("model")
    )


@empty_on_insufficient_data(DEPTH_CURVE_SCHEMA)
def trip_tree_depth_curve(
    spark: SparkSession, data_dir: str, *, depths: Sequence[int] = range(7, 20)
) -> DataFrame:
    """Compute a decision tree's training and validation error at each depth, to show where it starts to overfit."""
    dataset = _build_basic_examples(spark, data_dir)
    errors = {
        (depth, split): rmse
        for depth, split, rmse in tree_depth_curve(dataset, depths).collect()
    }
    curve = {
        depth: (errors[depth, "train"], errors.get((depth, "valid")))
        for depth in sorted(depths)
    }
    return _build_validation_curve(dataset, curve, DEPTH_CURVE_SCHEMA)


@empty_on_insufficient_data(BOOSTING_CURVE_SCHEMA)
def trip_boosting_early_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    most_trees: int = 300,
    patience: int = 20,
    min_leaf: int = 1,
) -> DataFrame:
    """Train a boosted duration model with early stopping and return the error after each boosting round.

    Features are binned once for all trees. Writes the ``model`` from the best round and its ``importances``.
    """
    outputs = OutputStore.of(spark, out_dir, "trip_boosting_early_stop")
    trips = _read_basic_trips(spark, data_dir)
    preprocessor = fit_preparation(
        get_train_split(trips), steps=dict.fromkeys(BASIC_FEATURES, "binned")
    )
    dataset = repartition_for_training(
        preprocessor.transform(trips).select(
            "trip_id", "split", FEATURES_COL, LABEL_COL
        ),
        ["trip_id"],
    )
    model, history = fit_boosted_early_stop(
        dataset,
        "trip_id",
        max_depth=6,
        rate=0.1,
        most_trees=most_trees,
        patience=patience,
        share=0.9,
        min_leaf=min_leaf,
    )
    outputs.save_model("model", PipelineModel([preprocessor, model]))
    outputs.write("importances", feature_importances(spark, model, BASIC_FEATURES))
    return _build_validation_curve(
        dataset, dict(enumerate(history, start=1)), BOOSTING_CURVE_SCHEMA
    )


@empty_on_insufficient_data(LINEAR_FIT_SCHEMA)
def trip_gradient_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear duration model on scaled features with a gradient-based solver and return its coefficients."""
    features = ["passenger_count", *ROUTE_METRICS]
    complete_trips = read_routed_trips(spark, data_dir).filter(
        has_valid_duration() & all_finite(features)
    )
    trips = checkpoint(
        complete_trips.select(*features, log_duration().alias(LABEL_COL))
    )
    train_df = fit_preparation(
        trips, features, scaling="minmax", fill="zero"
    ).transform(trips)
    model = gradient_linear_regressor().fit(train_df)
    metrics = evaluate_model(model, train_df, regressor_metrics())
    terms = LinearFit.of(model).terms(features)
    return create_local_df(
        spark, [(*term, metrics.n, metrics.mse) for term in terms], LINEAR_FIT_SCHEMA
    )


def _prediction_to_seconds() -> Column:
    """Convert the log-scale prediction to seconds, clamping overflow to the largest finite double."""
    return F.least(F.expm1("prediction"), F.lit(sys.float_info.max))


def _with_model_inputs(routed_trips: DataFrame, data_dir: str) -> DataFrame:
    return with_weather(
        routed_trips, read_hourly_weather(routed_trips.sparkSession, data_dir)
    ).withColumns(build_trip_features())


def _with_split(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "split", random_holdout("trip_id", VALIDATION_FRACTION, "valid")
    )


def _read_basic_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_trips = read_routed_trips(spark, data_dir).filter(
        has_valid_duration() & ~holds(is_too_fast())
    )
    trips = valid_trips.withColumns(build_trip_features()).select(
        "trip_id", *BASIC_FEATURES, log_duration().alias(LABEL_COL)
    )
    return checkpoint(_with_split(trips))


def _build_basic_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _read_basic_trips(spark, data_dir)
    preprocessed = fit_preparation(get_train_split(trips), BASIC_FEATURES).transform(
        trips
    )
    return repartition_for_training(
        preprocessed.select("trip_id", "split", FEATURES_COL, LABEL_COL), ["trip_id"]
    )


def _build_validation_curve(
    dataset: DataFrame, errors: dict[int, tuple[float, float | None]], schema: str
) -> DataFrame:
    """Return training and validation error per step, flagging the first step with the lowest validation error."""
    n_rows = dataset.count()
    best_step = min(errors, key=lambda step: errors[step][1] or 0.0)
    return create_local_df(
        dataset.sparkSession,
        [(step, n_rows, *errors[step], step == best_step) for step in errors],
        schema,
    )
