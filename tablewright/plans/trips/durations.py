"""Trip duration analysis: distributions, correlations and accuracy of the routing service's estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import WEEKDAYS
from tablewright.functions.geometry import speed_kmh
from tablewright.operators.correlation import spearman
from tablewright.operators.metrics import (
    median_absolute_error,
    regression_metrics,
    residual_profile,
)
from tablewright.operators.normality import dagostino_k2
from tablewright.operators.profiling import histogram, qq_points
from tablewright.operators.quantiles import (
    QUARTILES,
    approximate_percentiles,
    box_stats,
    quantile_of_ranked,
)
from tablewright.operators.ranking import ranked_values
from tablewright.operators.significance import ALPHA, is_significant
from tablewright.plans.trips.features import (
    HOLIDAYS,
    ROUTE_METRICS,
    has_valid_duration,
    log_duration,
    build_trip_features,
    read_routed_trips,
    read_trips,
)
from tablewright.runtime import checkpoint, parallel_map


def trip_duration_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median duration by pickup hour, pivoted to one column per weekday."""
    group_cols = {
        "pickup_hour": F.hour("pickup_datetime"),
        "weekday": F.weekday("pickup_datetime"),
    }
    ranked = ranked_values(
        _read_valid_duration_trips(spark, data_dir).withColumns(group_cols),
        "trip_duration",
        list(group_cols),
    )
    group_stats = ranked.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), quantile_of_ranked(0.5).alias("median")
    )
    medians = [
        F.max(F.when(F.col("weekday") == day, F.col("median"))).alias(name)
        for day, name in enumerate(WEEKDAYS)
    ]
    return group_stats.groupBy("pickup_hour").agg(F.sum("n").alias("n_trips"), *medians)


def trip_duration_by_attribute(
    spark: SparkSession, data_dir: str, *, holidays: Sequence[str] = HOLIDAYS
) -> DataFrame:
    """Compute trip counts and duration box plot stats by vendor, store-and-forward flag, hour, weekday and holiday."""
    attributes = [
        "vendor_id",
        "store_and_fwd_flag",
        "pickup_hour",
        "pickup_weekday",
        "pickup_holiday",
    ]
    trips = _read_valid_duration_trips(spark, data_dir).withColumns(
        build_trip_features(holidays)
    )
    stringified = trips.select(
        "trip_duration", *[F.col(name).cast("string") for name in attributes]
    )
    unpivoted = stringified.unpivot(
        "trip_duration", attributes, "attribute", "attribute_value"
    ).dropna()
    return box_stats(unpivoted, "trip_duration", ["attribute", "attribute_value"])


def trip_duration_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a histogram of log duration per vendor, using shared bins so that vendors are comparable."""
    counts = histogram(
        _read_valid_duration_trips(spark, data_dir), log_duration(), bins, ["vendor_id"]
    )
    return counts.withColumnRenamed("n", "n_trips")


def trip_duration_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q plot points for log duration against a normal distribution."""
    return qq_points(_read_valid_duration_trips(spark, data_dir), log_duration())


def trip_duration_normality(
    spark: SparkSession, data_dir: str, *, alpha: float = ALPHA
) -> DataFrame:
    """Run D'Agostino's K-squared normality test on log duration for each vendor."""
    results = dagostino_k2(
        _read_valid_duration_trips(spark, data_dir), log_duration(), ["vendor_id"]
    )
    return results.withColumn("reject", is_significant("p_value", alpha))


def trip_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of duration with each route metric and with passenger count."""
    return spearman(
        read_routed_trips(spark, data_dir),
        [*ROUTE_METRICS, "passenger_count"],
        "trip_duration",
    )


def trip_speed_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate speed percentiles by pickup hour, using a single-pass sketch to avoid a sort."""
    valid_trips = read_routed_trips(spark, data_dir).filter(
        (F.col("trip_duration") > 0) & F.col("total_distance").isNotNull()
    )
    speed = speed_kmh("total_distance", "trip_duration").alias("speed")
    speeds = valid_trips.select(F.hour("pickup_datetime").alias("pickup_hour"), speed)
    quantiles = approximate_percentiles(speeds, "speed", percents, ["pickup_hour"])
    return quantiles.select(
        "pickup_hour",
        "percent",
        F.col("n").alias("n_trips"),
        F.col("quantile").alias("speed_kmh"),
    )


def route_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the routing service's estimated travel time against the actual duration for each vendor."""
    trips = read_routed_trips(spark, data_dir).select(
        "vendor_id", "trip_duration", "total_travel_time"
    )
    trips = checkpoint(
        trips.filter((F.col("trip_duration") >= 0) & (F.col("total_travel_time") >= 0))
    )
    metrics, median_errors, residuals = parallel_map(
        spark,
        lambda metric_fn: metric_fn(
            trips, "trip_duration", "total_travel_time", ["vendor_id"]
        ),
        [regression_metrics, median_absolute_error, residual_profile],
    )
    residual_stats = residuals.select(
        "vendor_id",
        *[F.col(name).alias(f"residual_{name}") for name in QUARTILES],
        "n_outliers",
    )
    return metrics.join(median_errors, "vendor_id").join(residual_stats, "vendor_id")


def _read_valid_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir).filter(has_valid_duration())
