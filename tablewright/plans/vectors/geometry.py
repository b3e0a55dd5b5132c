"""Geometric analysis of embeddings. Vectors with the wrong dimension or missing values are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.geometry import (
    cosine_distance,
    dot_product,
    is_valid_vector,
    vector_distance,
    vector_norm,
)
from tablewright.operators.clustering.projection import cosine_distance_pca
from tablewright.operators.vector_pairs import distance_extremes, orthogonal_pairs
from tablewright.sources.tables import read_table

DIMENSIONS = 64

_PAIR_COLUMN_RENAMES = {"key_a": "vec_id_a", "key_b": "vec_id_b"}


def read_vectors(spark: SparkSession, data_dir: str, dimensions: int) -> DataFrame:
    """Read ``vec_id`` and ``embedding`` for all valid vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vectors.filter(is_valid_vector("embedding", dimensions))


def vector_centroid_measures(
    spark: SparkSession, data_dir: str, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compute each vector's norm, and its dot product with and distances to the centroid, for outlier detection."""
    vectors = read_vectors(spark, data_dir, dimensions)
    components = vectors.select(F.posexplode("embedding").alias("axis", "value"))
    means = components.groupBy("axis").agg(F.avg("value")).collect()
    centroid = F.lit([mean for _, mean in sorted(means)]).cast("array<double>")
    return vectors.select(
        "vec_id",
        vector_norm("embedding").alias("norm"),
        dot_product("embedding", centroid).alias("dot_product"),
        vector_distance("embedding", centroid).alias("distance"),
        cosine_distance("embedding", centroid).alias("cosine_distance"),
    )


def vector_cosine_map(
    spark: SparkSession, data_dir: str, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Project vectors to two dimensions using PCA on their pairwise cosine distances."""
    return cosine_distance_pca(
        read_vectors(spark, data_dir, dimensions),
        "vec_id",
        "embedding",
        dimensions,
        ["x", "y"],
    )


def vector_distance_extremes(
    spark: SparkSession, data_dir: str, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Find the closest pair and the farthest pair of vectors."""
    extremes = distance_extremes(
        read_vectors(spark, data_dir, dimensions), "vec_id", "embedding"
    )
    return extremes.withColumnsRenamed(_PAIR_COLUMN_RENAMES)


def vector_orthogonal_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = DIMENSIONS,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Find all pairs of vectors that are orthogonal within ``tolerance``."""
    pairs = orthogonal_pairs(
        read_vectors(spark, data_dir, dimensions), "vec_id", "embedding", tolerance
    )
    return pairs.withColumnsRenamed(_PAIR_COLUMN_RENAMES)
