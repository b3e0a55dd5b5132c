"""Hotel review analysis: text features, data quality and score prediction."""

from tablewright.plans.reviews.features import (
    review_feature_scaling,
    review_features,
    review_sentiment,
    review_tag_counts,
    score_reviews_by_lexicon,
)
from tablewright.plans.reviews.models import (
    review_score_model,
    suspicious_hotels,
    unlabelled_review_classes,
)
from tablewright.plans.reviews.profile import (
    hotel_score_normality,
    review_column_profile,
    review_coordinates_filled,
    review_density_curves,
    review_duplicates,
    review_feature_scores,
    review_seeded_shuffle,
)

__all__ = [
    "hotel_score_normality",
    "review_column_profile",
    "review_coordinates_filled",
    "review_density_curves",
    "review_duplicates",
    "review_feature_scaling",
    "review_feature_scores",
    "review_features",
    "review_score_model",
    "review_seeded_shuffle",
    "review_sentiment",
    "review_tag_counts",
    "score_reviews_by_lexicon",
    "suspicious_hotels",
    "unlabelled_review_classes",
]
