"""Retail customer analytics: profiling, segmentation, and spending and response models."""

from tablewright.plans.shoppers.profile import (
    shopper_correlations,
    shopper_features,
    shopper_group_box_stats,
    shopper_numeric_profile,
    shopper_spending_anova,
    shopper_trend_lines,
)
from tablewright.plans.shoppers.response import (
    shopper_learning_curve,
    shopper_minority_oversampling,
    shopper_nearest_neighbours,
    shopper_response_threshold,
    shopper_weighted_cross_validation,
)
from tablewright.plans.shoppers.spending import (
    shopper_adaboost,
    shopper_feature_elimination,
    shopper_lasso_fit,
    shopper_linear_fit,
    shopper_ridge_leave_one_out,
    shopper_spend_model,
    shopper_stacked_regression,
)
from tablewright.plans.shoppers.tuning import (
    shopper_preparation_search,
    shopper_ridge_penalty_curve,
)

__all__ = [
    "shopper_adaboost",
    "shopper_correlations",
    "shopper_feature_elimination",
    "shopper_features",
    "shopper_group_box_stats",
    "shopper_lasso_fit",
    "shopper_learning_curve",
    "shopper_linear_fit",
    "shopper_minority_oversampling",
    "shopper_nearest_neighbours",
    "shopper_numeric_profile",
    "shopper_preparation_search",
    "shopper_response_threshold",
    "shopper_ridge_leave_one_out",
    "shopper_ridge_penalty_curve",
    "shopper_spend_model",
    "shopper_spending_anova",
    "shopper_stacked_regression",
    "shopper_trend_lines",
    "shopper_weighted_cross_validation",
]
