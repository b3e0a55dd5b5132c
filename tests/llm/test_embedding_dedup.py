"""Tests for embedding near-duplicate detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from tablewright.llm.embedding_dedup import (
    find_embedding_duplicate_groups,
    embedding_duplicate_report,
)
from tablewright.llm.pass_plan import plan_passes
from tablewright.runtime import create_local_df
from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal, read_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_duplicate_groups(ids, vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))]
    )
    return [
        (x, int(degree), roots[x], roots[x] == x)
        for x, degree in zip(ids, adjacency.sum(axis=1), strict=True)
    ]


def test_groups_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)

    def add_noise(centres, scale):
        return centres + scale * rng.standard_normal(centres.shape)

    base_vectors = rng.standard_normal((1200, 32))
    angles = np.linspace(0, 3, 20)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            # Pairs on both sides of the threshold, exact and scaled duplicates, and a transitive chain.
            add_noise(base_vectors[:400], 0.2),
            np.repeat(base_vectors[:10], 20, axis=0),
            3 * base_vectors[10:20],
            np.cos(angles) * base_vectors[500] + np.sin(angles) * base_vectors[501],
            # Dense clusters much larger than the window: one tight, one straddling the threshold.
            add_noise(np.tile(base_vectors[0], (300, 1)), 0.02),
            add_noise(
                np.tile(base_vectors[1], (400, 1)), rng.uniform(0.03, 0.22, (400, 1))
            ),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    df = create_local_df(
        spark, zip(ids, vectors.tolist(), labels.tolist(), strict=True), SCHEMA
    )
    assert_rows_equal(
        find_embedding_duplicate_groups(df, tile_vectors=64),
        reference_duplicate_groups(ids, vectors, labels),
    )


def make_near_threshold_pairs(n_pairs):
    """Generate 64-dimensional pairs with cosine similarity just above 0.98 within a pair and about 0.8 across pairs."""
    rng = np.random.default_rng(0)

    def rotate_randomly(unit_vectors, cosines):
        ortho = rng.standard_normal(unit_vectors.shape)
        ortho -= (ortho * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
        return cosines * unit_vectors + np.sqrt(
            1 - cosines**2
        ) * ortho / np.linalg.norm(ortho, axis=1, keepdims=True)

    anchors = rotate_randomly(np.full((n_pairs, 64), 1 / 8), math.sqrt(0.8))
    return np.vstack(
        [anchors, rotate_randomly(anchors, rng.uniform(0.9801, 0.985, (n_pairs, 1)))]
    )


def assert_single_label_matches_brute_force(spark, vectors, **options):
    df = create_local_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    expected = reference_duplicate_groups(
        range(len(vectors)), vectors, np.zeros(len(vectors))
    )
    assert_rows_equal(find_embedding_duplicate_groups(df, **options), expected)


def test_finds_all_pairs_in_large_anisotropic_label(spark):
    assert_single_label_matches_brute_force(spark, make_near_threshold_pairs(4000))


def test_multi_tile_buckets_count_duplicates_and_dense_clusters_once(spark):
    pairs = make_near_threshold_pairs(500)
    rng = np.random.default_rng(1)
    dense_cluster = pairs[0] + rng.uniform(0.002, 0.03, (200, 1)) * rng.standard_normal(
        (200, 64)
    )
    vectors = np.vstack([pairs, pairs[:100], dense_cluster, dense_cluster[:20]])
    assert_single_label_matches_brute_force(spark, vectors, window=2, tile_vectors=32)


def make_pass_plan(unit_vectors, n_vectors):
    return plan_passes(
        unit_vectors[:128], n_vectors, math.acos(0.98), window=16, miss_rate=1e-5
    )


def test_comparisons_scale_subquadratically_for_anisotropic_vectors():
    def count_comparisons(n_vectors):
        unit_vectors = make_near_threshold_pairs(n_vectors // 2)
        rng = np.random.default_rng(2)
        plan = make_pass_plan(unit_vectors, n_vectors)
        total = 0
        for _ in range(plan.passes):
            signs = unit_vectors @ rng.standard_normal((64, plan.prefix_bits)) > 0
            _, bucket_sizes = np.unique(
                signs @ (1 << np.arange(plan.prefix_bits)), return_counts=True
            )
            total += 16 * n_vectors + (bucket_sizes[bucket_sizes > 17] ** 2).sum()
        return total

    assert count_comparisons(50_000) < 25 * count_comparisons(5_000)


@pytest.mark.parametrize("n_vectors", [1, 1000, 10**9])
@pytest.mark.parametrize(
    "sample", [make_near_threshold_pairs(128), np.eye(64), np.eye(64)[:1]]
)
def test_plan_meets_target_miss_rate(sample, n_vectors):
    plan = make_pass_plan(sample, n_vectors)
    assert (
        1 - (1 - math.acos(0.98) / math.pi) ** plan.prefix_bits
    ) ** plan.passes <= 1e-5


def test_dense_cluster_does_not_increase_prefix_length():
    basis = np.eye(64)
    assert make_pass_plan(
        np.vstack([basis, np.tile(basis[0], (32, 1))]), 10**6
    ) == make_pass_plan(basis, 10**6)


def test_handles_labels_with_different_plans_in_one_table(spark):
    isotropic = np.random.default_rng(3).standard_normal((150, 64))
    vectors = np.vstack(
        [
            make_near_threshold_pairs(1500),
            isotropic,
            isotropic + 0.2 * isotropic[::-1],
            isotropic[:1],
        ]
    )
    labels = np.repeat([0, 1, 2], [3000, 300, 1])
    df = create_local_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
        SCHEMA,
    )
    assert_rows_equal(
        find_embedding_duplicate_groups(df),
        reference_duplicate_groups(range(len(vectors)), vectors, labels),
    )


def test_similarity_threshold_is_inclusive(spark):
    df = create_local_df(
        spark, [(0, [1.0, 0.0], 1), (1, [4.0, 3.0], 1), (2, [4.0, -3.0001], 1)], SCHEMA
    )
    groups_df = find_embedding_duplicate_groups(df, threshold=0.8, sample_vectors=0)
    assert_rows_equal(groups_df, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    singletons = [
        *[(vector, 1) for vector in invalid * 2],
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 2),
    ]
    singletons += [([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    duplicates = [
        ([1.0, 2.0], 1),
        ([1.0, 2.0], 1),
        ([1e300, 2e300], 1),
        ([1e-300, 2e-300], 1),
    ]
    df = create_local_df(
        spark, [(n, *row) for n, row in enumerate(duplicates + singletons)], SCHEMA
    )
    expected = [
        (n, 3, 0, n == 0) if n < 4 else (n, 0, n, True)
        for n in range(len(duplicates + singletons))
    ]
    assert_rows_equal(find_embedding_duplicate_groups(df), expected)


def test_report_matches_reference_on_sample_tables(spark, tiny_dir):
    ids, vectors, labels = zip(
        *[row.values() for row in read_rows(tiny_dir, "embeddings")], strict=True
    )
    assert_rows_equal(
        embedding_duplicate_report(spark, tiny_dir),
        reference_duplicate_groups(ids, np.array(vectors), np.array(labels)),
    )
