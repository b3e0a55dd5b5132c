"""Taxi trips: features, duration statistics and models, and pickup zones."""

from tablewright.plans.trips.durations import (
    route_estimate_errors,
    trip_duration_by_attribute,
    trip_duration_by_hour_weekday,
    trip_duration_histogram,
    trip_duration_normality,
    trip_duration_qq_points,
    trip_rank_correlation,
    trip_speed_quantiles_approx,
)
from tablewright.plans.trips.features import (
    trip_features,
    trip_random_split,
    trip_route_alignment,
    trip_zscore_outliers,
)
from tablewright.plans.trips.models import (
    score_pending_trips,
    train_duration_model,
    trip_boosting_early_stop,
    trip_duration_model,
    trip_duration_submission,
    trip_gradient_linear_fit,
    trip_tree_depth_curve,
)

__all__ = [
    "route_estimate_errors",
    "score_pending_trips",
    "train_duration_model",
    "trip_boosting_early_stop",
    "trip_duration_by_attribute",
    "trip_duration_by_hour_weekday",
    "trip_duration_histogram",
    "trip_duration_model",
    "trip_duration_normality",
    "trip_duration_qq_points",
    "trip_duration_submission",
    "trip_features",
    "trip_gradient_linear_fit",
    "trip_random_split",
    "trip_rank_correlation",
    "trip_route_alignment",
    "trip_speed_quantiles_approx",
    "trip_tree_depth_curve",
    "trip_zscore_outliers",
]
