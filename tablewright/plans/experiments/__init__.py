"""Website A/B test jobs: summary metrics, significance tests and confidence intervals."""

from tablewright.plans.experiments.inference import (
    ab_confidence_intervals,
    ab_dwell_mean_test,
    ab_dwell_rank_test,
    ab_readout,
)
from tablewright.plans.experiments.visits import (
    ab_daily_cumulative,
    ab_price_mix,
    ab_summary,
)

__all__ = [
    "ab_confidence_intervals",
    "ab_daily_cumulative",
    "ab_dwell_mean_test",
    "ab_dwell_rank_test",
    "ab_price_mix",
    "ab_readout",
    "ab_summary",
]
