"""Test the trip jobs that have no SQL equivalent against reference computations and invariants."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablewright.plans import trips
from tablewright.plans.trips.features import ROUTE_METRICS
from tablewright.plans.trips.models import build_duration_examples
from tests import brute
from tests.support import (
    assert_rows_equal,
    uses_fitted_job,
    read_pandas,
    local,
    read_rows,
    write_table,
)


def read_trips_with_routes(data_dir):
    routes_pdf = read_pandas(data_dir, "trip_routes").drop_duplicates("trip_id")
    return read_pandas(data_dir, "taxi_trips").merge(routes_pdf, how="left")


def read_trips_in_city(data_dir):
    pdf = read_pandas(data_dir, "taxi_trips")
    return pdf[
        pdf.pickup_latitude.between(40.63, 40.85)
        & pdf.pickup_longitude.between(-74.03, -73.75)
    ]


def test_features_quarantine_invalid_trips_with_failed_rules(spark, tmp_path):
    # This timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
    pickup_time = datetime(2025, 3, 9, 2, 30)
    durations = {"fine": 600, "pending": None, "long": 86_400, "fast": 10}
    common = {"vendor_id": 1, "pickup_datetime": pickup_time}
    write_table(
        tmp_path,
        "taxi_trips",
        [
            {**common, "trip_id": name, "trip_duration": durations[name]}
            for name in durations
        ],
    )
    write_table(
        tmp_path, "trip_routes", [{"trip_id": "fine", "total_distance": 5000.0}] * 2
    )
    weather_rows = [
        {"observed_at": pickup_time.replace(minute=minute), "temperature": minute}
        for minute in (50, 10)
    ]
    data_dir = write_table(tmp_path, "weather_hours", weather_rows)

    features_df = trips.trip_features(
        spark, data_dir, f"{tmp_path}/out", holidays=["2025-03-09"] * 2
    )
    valid_df = features_df.select(
        "trip_id",
        "pickup_hour",
        "pickup_holiday",
        "total_distance",
        "temperature",
        "weather_event",
    )
    assert_rows_equal(
        valid_df, [(name, 2, 1, 5000.0, 10.0, "None") for name in ("fine", "pending")]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "trip_id", "broken_rules"
    )
    assert_rows_equal(
        quarantine_df,
        [("long", ["impossible_duration"]), ("fast", ["impossible_speed"])],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/rejections"),
        [("impossible_duration", 1), ("impossible_speed", 1)],
    )


def test_qq_points(spark, data_dir):
    log_durations = np.log1p(
        read_trips_with_routes(data_dir)
        .query("1 <= trip_duration <= 86399")
        .trip_duration.to_numpy()
    )
    z_scores = {
        percent: brute.NORMAL.inv_cdf(percent / 100) for percent in range(1, 100)
    }
    expected = [
        (
            percent,
            np.percentile(log_durations, percent),
            z,
            log_durations.mean() + log_durations.std() * z,
        )
        for percent, z in z_scores.items()
    ]
    assert_rows_equal(trips.trip_duration_qq_points(spark, data_dir), expected)


def test_normality_uses_population_moments(spark, data_dir):
    actual = local(trips.trip_duration_normality(spark, data_dir), "vendor_id")
    for vendor, rows in (
        read_trips_with_routes(data_dir)
        .query("1 <= trip_duration <= 86399")
        .groupby("vendor_id")
    ):
        z = brute.standardise(np.log1p(rows.trip_duration))
        row = actual.loc[vendor]
        assert [row.n, row.skewness, row["kurtosis"]] == pytest.approx(
            [len(z), (z**3).mean(), (z**4).mean()]
        )
        assert row.p_value == pytest.approx(math.exp(-row.k2_statistic / 2))


def test_rank_correlation(spark, data_dir):
    pdf = read_trips_with_routes(data_dir)
    expected = []
    for feature in [*ROUTE_METRICS, "passenger_count"]:
        ranks = pdf[[feature, "trip_duration"]].dropna().rank()
        n, rho = len(ranks), ranks.corr().iloc[0, 1]
        expected.append(
            (
                feature,
                n,
                rho,
                2
                * brute.student_t_cdf(
                    -abs(rho) * math.sqrt((n - 2) / (1 - rho**2)), n - 2
                ),
            )
        )
    assert_rows_equal(trips.trip_rank_correlation(spark, data_dir), expected)


def test_speed_quantiles_are_within_rank_error_bound(spark, data_dir):
    pdf = (
        read_trips_with_routes(data_dir)
        .query("trip_duration > 0")
        .dropna(subset="total_distance")
    )
    actual = trips.trip_speed_quantiles_approx(spark, data_dir).collect()
    assert len(actual) == 6 * pdf.pickup_datetime.dt.hour.nunique()
    for hour, percent, n, speed in actual:
        speeds = (pdf.total_distance / pdf.trip_duration * 3.6)[
            pdf.pickup_datetime.dt.hour == hour
        ]
        assert n == len(speeds)
        assert (speeds < speed).sum() <= (percent / 100 + 0.001) * n + 1
        assert (speeds <= speed).sum() >= (percent / 100 - 0.001) * n - 1


def test_random_split_matches_fractions_and_ignores_row_order(
    spark, sample_dir, tmp_path
):
    split = local(
        trips.trip_random_split(spark, sample_dir, f"{tmp_path}/out"), "trip_id"
    ).split
    n = read_pandas(sample_dir, "taxi_trips").trip_duration.count()
    for name, fraction in {"train": 0.8, "valid": 0.1, "test": 0.1}.items():
        assert abs((split == name).sum() - n * fraction) < 4 * math.sqrt(
            n * fraction * (1 - fraction)
        )
        assert (
            spark.read.parquet(f"{tmp_path}/out/sets/split={name}").count()
            == (split == name).sum()
        )
    reordered_dir = write_table(
        tmp_path, "taxi_trips", read_rows(sample_dir, "taxi_trips")[::-1]
    )
    assert local(trips.trip_random_split(spark, reordered_dir), "trip_id").split.equals(
        split
    )
    assert not local(
        trips.trip_random_split(spark, sample_dir, seed=1), "trip_id"
    ).split.equals(split)


def test_gradient_fit_converges_to_least_squares_error(spark, data_dir):
    features = ["passenger_count", *ROUTE_METRICS]
    rows = (
        read_trips_with_routes(data_dir)
        .query("1 <= trip_duration <= 86399")
        .dropna(subset=features)
    )
    x = brute.with_intercept(brute.min_max_scale(rows[features]))
    y = np.log1p(rows.trip_duration)
    actual = local(trips.trip_gradient_linear_fit(spark, data_dir), "term").loc[
        ["intercept", *features]
    ]
    assert actual.mse.iloc[0] == pytest.approx(
        ((x @ actual.coefficient.to_numpy() - y) ** 2).mean()
    )
    assert actual.mse.iloc[0] == pytest.approx(
        np.linalg.lstsq(x, y)[1][0] / len(y), rel=1e-4
    )
    assert set(actual.n) == {len(rows)}


@uses_fitted_job(trips.trip_tree_depth_curve)
def test_depth_curve_shows_overfitting(sample_dir, fitted):
    result, _ = fitted
    curve = local(result, "max_depth")
    pdf = read_trips_with_routes(sample_dir).query(
        "1 <= trip_duration <= 86399 and not total_distance / trip_duration * 3.6 > 300"
    )
    assert curve.index.tolist() == list(range(7, 20)) and set(curve.n_rows) == {
        len(pdf)
    }
    assert (
        curve.train_rmsle.is_monotonic_decreasing
        and curve.valid_rmsle[19] > curve.train_rmsle[19]
    )
    assert (
        curve.index[curve.is_best].tolist() == [curve.valid_rmsle.idxmin()]
        and curve.valid_rmsle.min() < 0.6
    )


@uses_fitted_job(trips.trip_boosting_early_stop)
def test_boosting_stops_after_twenty_rounds_without_improvement_and_saves_best_model(
    spark, sample_dir, fitted
):
    result, out_dir = fitted
    curve = local(result, "round_number")
    best_round = curve.valid_rmsle.idxmin()
    assert curve.index.tolist() == list(range(1, min(best_round + 20, 300) + 1))
    assert (
        curve.index[curve.is_best].tolist() == [best_round]
        and curve.valid_rmsle[best_round] < 0.55
    )

    scored_df = PipelineModel.load(f"{out_dir}/model").transform(
        build_duration_examples(spark, sample_dir)
    )
    rmsle = scored_df.agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))
    ).first()[0]
    assert curve.train_rmsle[best_round] < rmsle < curve.valid_rmsle[best_round]
    assert local(
        spark.read.parquet(f"{out_dir}/importances")
    ).importance.sum() == pytest.approx(1)


@uses_fitted_job(trips.trip_duration_model)
def test_model_comparison_saves_best_model(spark, sample_dir, fitted):
    result, out_dir = fitted
    metrics = local(result, "model")
    pdf = read_trips_with_routes(sample_dir)
    speed = (
        pdf.total_distance.fillna(pdf.total_distance.median()) / pdf.trip_duration * 3.6
    )
    assert set(metrics.n_rows) == {
        (pdf.trip_duration.between(1, 86399) & (speed <= 300)).sum()
    }
    assert len(metrics) == 5 and metrics.index[metrics.is_best].tolist() == [
        metrics.valid_rmsle.idxmin()
    ]
    assert metrics.valid_rmsle.min() < 0.55

    scored_pdf = local(
        PipelineModel.load(f"{out_dir}/model")
        .transform(build_duration_examples(spark, sample_dir))
        .drop("features")
    )
    assert (
        math.sqrt(((scored_pdf.label - scored_pdf.prediction) ** 2).mean())
        < metrics.valid_rmsle.min()
    )
    assert spark.read.parquet(f"{out_dir}/boosting_importances").count() == 10


@uses_fitted_job(trips.trip_duration_submission)
def test_submission_correlates_with_route_travel_time(spark, sample_dir, fitted):
    result, out_dir = fitted
    predicted = local(result, "trip_id").predicted_duration
    pdf = read_trips_with_routes(sample_dir).set_index("trip_id").sort_index()
    unlabelled_pdf = pdf[pdf.trip_duration.isna()]
    assert predicted.index.equals(unlabelled_pdf.index) and np.isfinite(predicted).all()
    assert np.log1p(predicted).corr(np.log1p(unlabelled_pdf.total_travel_time)) > 0.75
    assert predicted.median() == pytest.approx(pdf.trip_duration.median(), rel=0.3)
    assert_rows_equal(
        spark.read.csv(f"{out_dir}/submission", header=True, inferSchema=True),
        predicted.items(),
    )
