"""Column expressions for geospatial distances, bearings and vector math."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column, holds, sum_columns
from tablewright.functions.numbers import clamp, finite_or_null, is_finite, safe_divide

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: ColumnLike, lng1: ColumnLike, lat2: ColumnLike, lng2: ColumnLike
) -> Column:
    """Return the great-circle distance in km between two points given in degrees."""
    lat1, lng1, lat2, lng2 = (
        F.radians(finite_or_null(angle)) for angle in (lat1, lng1, lat2, lng2)
    )
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))


def bearing_degrees(
    lat1: ColumnLike, lng1: ColumnLike, lat2: ColumnLike, lng2: ColumnLike
) -> Column:
    """Return the initial bearing from the first point to the second, in [-180, 180]; 0 for identical points."""
    lat1, lng1, lat2, lng2 = (
        F.radians(finite_or_null(angle)) for angle in (lat1, lng1, lat2, lng2)
    )
    east = F.sin(lng2 - lng1) * F.cos(lat2)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(lng2 - lng1)
    return F.degrees(F.atan2(east, north))


def speed_kmh(metres: ColumnLike, seconds: ColumnLike) -> Column:
    """Return the average speed in km/h, or null if the duration is zero."""
    return safe_divide(finite_or_null(metres), seconds) * 3.6


def squared_distance(
    point: Sequence[ColumnLike], other: Sequence[ColumnLike | float]
) -> Column:
    """Return the squared Euclidean distance between two points given as sequences of coordinates."""
    diffs = [as_column(a) - as_column(b) for a, b in zip(point, other, strict=True)]
    return sum_columns(diff * diff for diff in diffs)


def weighted_sum(values: Sequence[ColumnLike], weights: Sequence[float]) -> Column:
    """Return the row-wise weighted sum of the values, using constant weights."""
    return sum_columns(
        as_column(value) * float(weight)
        for value, weight in zip(values, weights, strict=True)
    )


def is_valid_vector(vector: ColumnLike, dimensions: int) -> Column:
    """Check whether an array has exactly ``dimensions`` elements, all of them finite."""
    vector = as_column(vector)
    return holds(
        (F.array_size(vector) == dimensions)
        & F.forall(vector, lambda value: is_finite(value))
    )


def dot_product(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the dot product of two arrays in double precision."""
    products = F.zip_with(
        as_column(left), as_column(right), lambda a, b: a.cast("double") * b
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def vector_norm(vector: ColumnLike) -> Column:
    """Return the Euclidean (L2) norm of an array."""
    return F.sqrt(dot_product(vector, vector))


def vector_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Euclidean distance between two arrays."""
    return vector_norm(
        F.zip_with(as_column(left), as_column(right), lambda a, b: a.cast("double") - b)
    )


def cosine_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Return one minus the cosine similarity of two arrays, or null if either has zero norm."""
    return 1 - safe_divide(
        dot_product(left, right), vector_norm(left) * vector_norm(right)
    )
