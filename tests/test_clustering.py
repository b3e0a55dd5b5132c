"""Test clustering and nearest-neighbour search against brute-force results on adversarial inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablewright.operators.clustering.components import connected_components
from tablewright.operators.clustering.density import cluster_dbscan
from tablewright.operators.clustering.hulls import convex_hulls
from tablewright.operators.clustering.projection import principal_components
from tablewright.operators.neighbours import nearest_neighbours, neighbour_vote
from tablewright.runtime import create_local_df
from tests import brute
from tests.support import assert_rows_equal

XY_COLUMNS = ["x", "y"]


def make_xy_df(spark, points):
    rows = [
        (point_id, *point)
        for point_id, point in enumerate(np.asarray(points, dtype=float).tolist())
    ]
    return create_local_df(spark, rows, "id int, x double, y double")


def test_connected_components_on_long_paths_and_star_graph(spark, as_if_large):
    nodes = np.random.default_rng(9).permutation(400).tolist()
    path_edges = [
        *zip(nodes[:199], nodes[1:200], strict=True),
        *zip(nodes[200:299], nodes[201:300], strict=True),
    ]
    edges_df = create_local_df(
        spark,
        [*path_edges, *[(nodes[300], leaf) for leaf in nodes[300:]]],
        "a int, b int",
    )
    expected = [
        (node, min(component))
        for component in (nodes[:200], nodes[200:300], nodes[300:])
        for node in component
    ]
    assert_rows_equal(connected_components(edges_df, edges_per_task=60), expected)
    assert_rows_equal(connected_components(edges_df), expected)


@pytest.mark.parametrize("gap", [0.9999, 1.0001])
def test_dbscan_on_dense_lines_with_gap_near_radius(spark, gap):
    line_points = np.linspace(0, 6, 300)[:, None] * [0.6, 0.8]
    random_points = np.random.default_rng(3).uniform(8, 16, (120, 2))
    points = np.vstack(
        [
            line_points,
            line_points + np.multiply(gap, [0.8, -0.6]),
            random_points,
            [[1e150, -1e150]] * 3,
        ]
    )
    result_df = cluster_dbscan(make_xy_df(spark, points), "id", "x", "y", 1.0, 6)
    assert_rows_equal(result_df, brute.dbscan(list(range(len(points))), points, 1.0, 6))


def test_nearest_neighbours_with_mixed_scales_ties_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(10)
    samples = [
        rng.integers(0, 12, (200, 2)),
        1e-6 * rng.normal(size=(200, 2)),
        rng.standard_cauchy((200, 2)) ** 3,
    ]
    points = np.vstack([*samples, [[5, 5]] * 300])
    distances = brute.pairwise_distances(points, points) + np.diag(
        [np.inf] * len(points)
    )
    result_df = nearest_neighbours(
        make_xy_df(spark, points), "id", XY_COLUMNS, 4
    ).select("id", "neighbours.id")
    assert_rows_equal(
        result_df,
        enumerate(np.argsort(distances, axis=1, kind="stable")[:, :4].tolist()),
    )


def test_unlabelled_rows_are_classified_by_labelled_neighbours(spark):
    points_df = make_xy_df(spark, [[0, 0], [1, 0], [4, 0], [9, 0], [3, 0], [3, 0]])
    labelled_df = points_df.withColumn("kind", F.get(F.lit(["a", "a", "b", "b"]), "id"))
    neighbours_df = nearest_neighbours(
        labelled_df, "id", XY_COLUMNS, 3, ["kind"], among=labelled_df.dropna()
    )
    votes_df = neighbours_df.filter("kind is null").select(
        neighbour_vote("kind", "b"), neighbour_vote("kind", "b", by_distance=True)
    )
    assert_rows_equal(votes_df, [(1 / 3, 6 / 11)] * 2)


def test_convex_hulls_of_point_line_and_square_spanning_multiple_strips(spark):
    shapes = {
        "point": [(1, 1), (1.000001, 1)],
        "line": [(2, 2), (0, 0), (1, 1)],
        "square": [(x, y) for x in range(-2, 3) for y in range(-2, 3)],
    }
    points_df = create_local_df(
        spark,
        [(name, float(x), float(y)) for name in shapes for x, y in shapes[name]],
        "g string, x double, y double",
    )
    vertices = {
        "point": [(1, 1)],
        "line": [(0, 0), (2, 2)],
        "square": [(-2, -2), (2, -2), (2, 2), (-2, 2)],
    }
    expected = [
        (name, position, *vertex)
        for name in vertices
        for position, vertex in enumerate(vertices[name], start=1)
    ]
    assert_rows_equal(convex_hulls(points_df, "x", "y", ["g"]), expected)


def test_zero_variance_principal_component_projects_to_zero(spark):
    projected_df, variance_ratios = principal_components(
        make_xy_df(spark, [[1, 3], [2, 5], [3, 7]]), XY_COLUMNS, ["first", "second"]
    )
    assert variance_ratios == pytest.approx([1, 0])
    assert_rows_equal(
        projected_df.select("first", "second"), [(-(3**0.5), 0), (0.0, 0), (3**0.5, 0)]
    )
