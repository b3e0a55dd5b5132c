"""Calendar, route, geometry and weather features for taxi trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, flag, named
from tablewright.functions.dates import hour_start, is_in_dates, iso_weekday
from tablewright.functions.geometry import bearing_degrees, haversine_km, speed_kmh
from tablewright.functions.numbers import DEFAULT_SEED, finite_or_null
from tablewright.operators.cleaning import (
    broken_rules,
    compute_sequential_sigma_bounds,
    count_rule_violations,
    impute,
)
from tablewright.operators.joins import full_outer_join_by_key, join_lookup
from tablewright.operators.ranking import top_rows_per_group
from tablewright.operators.splits import random_split
from tablewright.runtime import checkpoint
from tablewright.sources.outputs import OutputStore
from tablewright.sources.tables import read_table

COORDINATE_COLUMNS = [
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
]
ROUTE_METRICS = ["total_distance", "total_travel_time", "number_of_steps"]
WEATHER_METRICS = ["temperature", "visibility", "wind_speed", "precip"]
NO_WEATHER_EVENT = "None"

HOLIDAYS = ("2025-01-01", "2025-02-17", "2025-05-01", "2025-06-09")
MAX_TRIP_SECONDS = 86_399
MAX_SPEED_KMH = 300


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips, including those whose duration is not yet known."""
    return read_table(spark, data_dir, "taxi_trips")


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read routes, deduplicated by ``trip_id``. Redelivered routes are assumed to be identical."""
    return (
        read_table(spark, data_dir, "trip_routes")
        .select("trip_id", *ROUTE_METRICS)
        .dropDuplicates(["trip_id"])
    )


def with_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join the route metrics as doubles. Missing routes and non-finite values yield nulls."""
    return trips.join(
        routes.withColumns({name: finite_or_null(name) for name in ROUTE_METRICS}),
        "trip_id",
        "left",
    )


def read_routed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips joined with their route metrics."""
    return with_routes(read_trips(spark, data_dir), read_routes(spark, data_dir))


def read_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the earliest weather observation per hour, so that joining on ``hour_start`` does not duplicate trips."""
    observations = read_table(spark, data_dir, "weather_hours").withColumn(
        "hour_start", hour_start("observed_at")
    )
    earliest = top_rows_per_group(observations, ["hour_start"], ["observed_at"], 1)
    return earliest.select(
        "hour_start",
        *[finite_or_null(name).alias(name) for name in WEATHER_METRICS],
        "weather_event",
    )


def has_valid_duration() -> Column:
    """Return whether the duration is at least one second and under a day, or null if it is unknown."""
    return F.col("trip_duration").between(1, MAX_TRIP_SECONDS)


def is_too_fast(distance_metres: ColumnLike = "total_distance") -> Column:
    """Return whether the average speed exceeds ``MAX_SPEED_KMH``, or null if the distance or duration is unknown."""
    return speed_kmh(distance_metres, "trip_duration") > MAX_SPEED_KMH


def log_duration() -> Column:
    """Return ``ln(1 + seconds)``. On this scale, durations are roughly normal and errors are relative."""
    return F.log1p("trip_duration")


def build_trip_features(holidays: Sequence[str] = HOLIDAYS) -> dict[str, Column]:
    """Build the calendar and geometry feature expressions, which depend only on trip columns."""
    return {
        "pickup_hour": F.hour("pickup_datetime"),
        "pickup_weekday": iso_weekday("pickup_datetime"),
        "pickup_holiday": flag(is_in_dates("pickup_datetime", holidays)),
        "haversine_km": haversine_km(*COORDINATE_COLUMNS),
        "direction": bearing_degrees(*COORDINATE_COLUMNS),
    }


def with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Join hourly weather to trips on the pickup hour."""
    trips_with_hour = trips.withColumn("hour_start", hour_start("pickup_datetime"))
    return (
        join_lookup(trips_with_hour, weather, ["hour_start"])
        .fillna({"weather_event": NO_WEATHER_EVENT})
        .drop("hour_start")
    )


def impute_weather_by_day(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return weather for each hour with trips, imputing missing metrics with the median over that day's trips.

    Trips in the same hour share their weather, so the median is computed from at most 24 values, weighted by trip count.
    """
    hourly = (
        trips.groupBy(hour_start("pickup_datetime").alias("hour_start"))
        .count()
        .join(weather, "hour_start", "left")
    )
    medians = F.struct(
        *[
            F.percentile(name, 0.5, F.col("count")).alias(name)
            for name in WEATHER_METRICS
        ]
    )
    hourly_records = F.collect_list(F.struct(*weather.columns))
    daily = hourly.groupBy(F.col("hour_start").cast("date")).agg(
        medians.alias("day"), hourly_records.alias("hours")
    )
    imputed_cols = {name: F.coalesce(name, f"day.{name}") for name in WEATHER_METRICS}
    return daily.select("day", F.inline("hours")).withColumns(imputed_cols).drop("day")


def trip_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Build calendar, route, geometry and weather features for valid trips, using median imputation.

    Writes ``features``, the invalid trips as ``quarantine``, and violation counts per rule as ``rejections``.
    """
    outputs = OutputStore.of(spark, out_dir, "trip_features")
    routed_trips = checkpoint(read_routed_trips(spark, data_dir))
    rules = {
        "impossible_duration": ~has_valid_duration(),
        "impossible_speed": is_too_fast(),
    }
    flagged = impute(routed_trips, ROUTE_METRICS, "median").withColumn(
        "broken_rules", broken_rules(rules)
    )
    is_rejected = F.size("broken_rules") > 0

    weather = impute_weather_by_day(routed_trips, read_hourly_weather(spark, data_dir))
    enriched = with_weather(flagged.filter(~is_rejected), weather).withColumns(
        build_trip_features(holidays)
    )
    features = enriched.select(
        "trip_id",
        "pickup_hour",
        "pickup_weekday",
        "pickup_holiday",
        *ROUTE_METRICS,
        "haversine_km",
        "direction",
        *WEATHER_METRICS,
        "weather_event",
        log_duration().alias("trip_duration_log"),
    )
    rejections = count_rule_violations(flagged, "broken_rules", list(rules))
    return outputs.write_all(
        features=features, quarantine=flagged.filter(is_rejected), rejections=rejections
    )["features"]


def trip_route_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join trips and routes on ``trip_id`` to show unmatched rows on either side."""
    joined = full_outer_join_by_key(
        read_trips(spark, data_dir),
        read_routes(spark, data_dir),
        "trip_id",
        ("trip", "route"),
    )
    return joined.select(
        "trip_id", "presence", "pickup_datetime", "trip_duration", *ROUTE_METRICS
    )


def trip_zscore_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    features: Sequence[str] = ("trip_duration", "total_distance", "number_of_steps"),
    sigmas: float = 3.0,
) -> DataFrame:
    """Detect outlier trips by z-score on a log scale, checking one feature at a time.

    Each feature's bounds are computed from the trips that passed the earlier checks. Writes ``outliers`` and ``cleaned``.
    """
    routed_trips = checkpoint(read_routed_trips(spark, data_dir))
    log_features = [
        F.when(F.col(name) >= 0, F.log1p(finite_or_null(name))) for name in features
    ]
    outlier_checks = []
    for i, bounds in enumerate(
        compute_sequential_sigma_bounds(routed_trips, log_features, sigmas)
    ):
        outlier_fields = {
            "round_number": F.lit(i + 1),
            "feature": F.lit(features[i]),
            "feature_value": F.col(features[i]).cast("double"),
            "lower_bound": F.lit(bounds.lower).cast("double"),
            "upper_bound": F.lit(bounds.upper).cast("double"),
        }
        outlier_checks.append(
            F.when(bounds.excludes(log_features[i]), F.struct(*named(outlier_fields)))
        )
    flagged = routed_trips.withColumn("finding", F.coalesce(*outlier_checks))
    written = OutputStore.of(spark, out_dir, "trip_zscore_outliers").write_all(
        outliers=flagged.filter(F.col("finding").isNotNull()).select(
            "trip_id", "finding.*"
        ),
        cleaned=flagged.filter(F.col("finding").isNull()).drop("finding"),
    )
    return written["outliers"]


def trip_random_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split trips with a known duration 80/10/10 into training, validation and test sets.

    Writes ``sets``, partitioned by ``split``.
    """
    labeled_trips = read_trips(spark, data_dir).filter(
        F.col("trip_duration").isNotNull()
    )
    split_trips = labeled_trips.withColumn(
        "split",
        random_split("trip_id", {"train": 0.8, "valid": 0.1, "test": 0.1}, seed),
    )
    return (
        OutputStore.of(spark, out_dir, "trip_random_split")
        .write("sets", split_trips, ["split"])
        .select("trip_id", "split")
    )
