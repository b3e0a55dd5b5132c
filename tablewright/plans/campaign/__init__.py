"""Bank deposit campaign jobs: cleaning, response analysis, classification and hyperparameter tuning."""

from tablewright.plans.campaign.contacts import (
    campaign_cleaning,
    campaign_encoding,
    campaign_expectations,
    campaign_stratified_folds,
)
from tablewright.plans.campaign.response import (
    campaign_best_features,
    campaign_precision_recall,
    campaign_response_profile,
    campaign_rule_report,
    deposit_rate_test,
)

__all__ = [
    "campaign_best_features",
    "campaign_cleaning",
    "campaign_encoding",
    "campaign_expectations",
    "campaign_precision_recall",
    "campaign_response_profile",
    "campaign_rule_report",
    "campaign_stratified_folds",
    "deposit_rate_test",
]
