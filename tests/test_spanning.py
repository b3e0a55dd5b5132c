"""Tests that the spanning tree and connected components algorithms avoid redundant work."""

import numpy as np
import pyarrow as pa

from tablewright.operators.clustering import components
from tests.support import assert_rows_equal


def test_connected_components_reduces_edge_count_each_iteration(spark, monkeypatch):
    edge_counts = []
    original_stars = components._stars
    monkeypatch.setattr(
        components,
        "_stars",
        lambda df, shuffled: edge_counts.append(df.count())
        or original_stars(df, shuffled),
    )
    edges_df = spark.range(4000).selectExpr("id", "id + 500")
    assert_rows_equal(
        components.connected_components(edges_df, 500),
        [(node, node % 500) for node in range(4500)],
    )
    assert (
        edge_counts == sorted(edge_counts, reverse=True) and sum(edge_counts) < 3 * 4000
    )
