"""Test the vector operators against brute-force all-pairs computation."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators.pivots import PivotIndex
from tablewright.operators.vector_pairs import (
    CLOSEST,
    FARTHEST,
    distance_extremes,
    find_extreme_pairs,
    select_keyed_points,
    orthogonal_pairs,
)
from tablewright.plans import vectors
from tablewright.runtime import create_local_df
from tests.support import assert_rows_equal, local, read_rows, write_table


def make_vectors_df(spark, values):
    return create_local_df(
        spark,
        enumerate(np.asarray(values, dtype=float).tolist()),
        "id bigint, v array<double>",
    )


def test_cosine_map_matches_pca_of_full_distance_matrix(spark, data_dir):
    embeddings = {
        row["vec_id"]: np.array(row["embedding"] or [], dtype=float)
        for row in read_rows(data_dir, "embeddings")
    }
    valid_vectors = {
        key: v
        for key, v in sorted(embeddings.items())
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    }
    unit_vectors = np.array([v / np.linalg.norm(v) for v in valid_vectors.values()])
    distances = 1 - unit_vectors @ unit_vectors.T
    left_vectors, singular_values, _ = np.linalg.svd(distances - distances.mean(axis=0))
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in (left_vectors * singular_values).T[:2]
    ]
    assert_rows_equal(
        vectors.vector_cosine_map(spark, data_dir),
        zip(valid_vectors, *axes, strict=True),
        tolerance=1e-7,
    )


def test_parallel_vectors_map_to_origin(spark, tmp_path):
    rows = [
        {"vec_id": scale, "embedding": [scale, 2 * scale, 0]} for scale in (0, 1, 3, 7)
    ]
    actual = vectors.vector_cosine_map(
        spark, write_table(tmp_path, "embeddings", rows), dimensions=3
    )
    assert sorted(actual.collect()) == [(1, 0, 0), (3, 0, 0), (7, 0, 0)]


@pytest.mark.parametrize("block_rows", [1000, 3, 40])
def test_tiles_cover_each_pair_once_with_ties_and_duplicates(spark, block_rows):
    values = np.random.default_rng(5).integers(-1, 2, (90, 4))
    pairs = list(combinations(range(len(values)), 2))
    actual = orthogonal_pairs(
        make_vectors_df(spark, values), "id", "v", 0.0, block_rows
    )
    assert_rows_equal(
        actual, [(a, b, 0.0) for a, b in pairs if values[a] @ values[b] == 0]
    )

    for points in (values, np.unique(values, axis=0) + 1e7):
        distances = {
            (a, b): np.linalg.norm(points[a] - points[b])
            for a, b in pairs
            if b < len(points)
        }
        expected = [
            (
                agg_fn.__name__,
                *agg_fn(distances, key=distances.get),
                agg_fn(distances.values()),
            )
            for agg_fn in (min, max)
        ]
        assert_rows_equal(
            distance_extremes(make_vectors_df(spark, points), "id", "v", block_rows),
            expected,
        )


def test_distance_extremes_with_single_or_identical_vectors(spark):
    assert distance_extremes(make_vectors_df(spark, [[1, 2]]), "id", "v").isEmpty()
    assert_rows_equal(
        distance_extremes(make_vectors_df(spark, [[1, 2]] * 3), "id", "v"),
        [("min", 0, 1, 0), ("max", 0, 1, 0)],
    )


def build_pivot_index(spark, points, **options):
    return PivotIndex.of(
        select_keyed_points(make_vectors_df(spark, points), "id", "v"), **options
    )


@pytest.mark.parametrize(("block_rows", "dimensions"), [(10, 16), (1000, 64)])
def test_prunes_most_pairs_of_clustered_vectors(spark, block_rows, dimensions):
    rng = np.random.default_rng(1)
    points = np.repeat(10 * rng.normal(size=(20, dimensions)), 50, axis=0) + rng.normal(
        size=(1000, dimensions)
    )
    left_ids, right_ids = np.triu_indices(len(points), 1)
    distances = np.concatenate(
        [
            np.linalg.norm(points[row + 1 :] - points[row], axis=1)
            for row in range(len(points))
        ]
    )
    extreme_indices = {CLOSEST: distances.argmin(), FARTHEST: distances.argmax()}
    index = build_pivot_index(spark, points, block_rows=block_rows)
    actual, n_compared = find_extreme_pairs(index, list(extreme_indices))
    assert_rows_equal(
        actual.values(),
        [
            (sign * distances[i], left_ids[i], right_ids[i])
            for sign, i in extreme_indices.items()
        ],
    )
    assert n_compared < len(distances) / 4
    candidates_df = index.between_blocks(
        lambda bounds: (bounds.least <= float(distances.min()))
        | (bounds.most >= float(distances.max()))
    )
    assert candidates_df.count() < index.n_blocks**2 / 2 / 4


def test_distance_ties_are_broken_by_smallest_keys(spark):
    actual = distance_extremes(
        make_vectors_df(spark, np.eye(24)), "id", "v", block_rows=8
    )
    assert_rows_equal(actual, [("min", 0, 1, 2**0.5), ("max", 0, 1, 2**0.5)])


def test_vector_replication_depends_on_parallelism_not_row_count(spark):
    def count_blocks(n_rows):
        return PivotIndex.of(
            spark.range(n_rows).selectExpr(
                "id AS key", "array(sin(id), cos(id)) AS point"
            )
        ).n_blocks

    assert count_blocks(20_000) == count_blocks(80_000) == 4


def test_heavily_duplicated_vector_does_not_skew_partitions(spark):
    values = np.vstack(
        [np.zeros((300, 3)), np.random.default_rng(2).uniform(1, 2, (600, 3))]
    )
    pairs_df = orthogonal_pairs(
        make_vectors_df(spark, values), "id", "v", 1e-4, block_rows=50
    )
    partition_sizes = local(pairs_df.groupBy(F.spark_partition_id()).count())["count"]
    assert (
        partition_sizes.sum() == 300 * 600 + 300 * 299 / 2
        and partition_sizes.max() < partition_sizes.sum() / 6
    )
