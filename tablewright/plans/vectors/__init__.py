"""Jobs that analyze tables of numeric vectors."""

from tablewright.plans.vectors.geometry import (
    vector_centroid_measures,
    vector_cosine_map,
    vector_distance_extremes,
    vector_orthogonal_pairs,
)

__all__ = [
    "vector_centroid_measures",
    "vector_cosine_map",
    "vector_distance_extremes",
    "vector_orthogonal_pairs",
]
